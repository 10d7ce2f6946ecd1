WITH RECURSIVE redirects AS (
    SELECT url AS address, redirect_to FROM http_responses
    WHERE status_code IN (301, 302, 303, 307, 308) AND redirect_to IS NOT NULL
), requests(url, final_url, n_redirects) AS (
    SELECT DISTINCT url, url, 0 FROM scan_catalog_responses WHERE url IS NOT NULL
    UNION ALL
    SELECT url, redirect_to, n_redirects + 1 FROM requests JOIN redirects ON final_url = address WHERE n_redirects < 30
)
SELECT q.url, final_url, n_redirects, status_code,
       CASE WHEN status_code = 200 THEN 'ok' WHEN status_code IS NULL THEN 'no_answer'
            WHEN final_url IN (SELECT address FROM redirects) THEN 'too_many_redirects' ELSE 'http_error' END AS outcome,
       CASE WHEN status_code = 200 THEN octet_length(coalesce(payload, ''::BLOB)) END AS n_bytes,
       CASE WHEN status_code = 200 THEN sha256(coalesce(payload, ''::BLOB)) END AS sha256
FROM requests q LEFT JOIN http_responses h ON h.url = final_url
QUALIFY n_redirects = max(n_redirects) OVER (PARTITION BY q.url)
