-- The DOIs logged under several spellings.
SELECT replace(regexp_replace(translate(trim(doi, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '^doi:', ''), '%2f', '/') AS normal_doi,
       count(*) AS n_spellings, sum(k)::BIGINT AS n, first(doi ORDER BY k DESC, doi) AS top_spelling, max(k) AS n_top
FROM (SELECT doi, n AS k FROM doi_totals)
GROUP BY normal_doi
HAVING n_spellings > 1
