"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

# The rule-matching step of `url_verdicts`. For pages without aliases, this is the final verdict.
URL_RULE_VERDICTS = """
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       arg_max(domain || prefix, length(domain || prefix)) AS rule,
       coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
