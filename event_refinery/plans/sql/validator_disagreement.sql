SELECT coalesce(basic.validation_error, 'valid') AS basic_verdict,
    coalesce(strict.validation_error, 'valid') AS strict_verdict,
    count(*) AS publications,
    count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM basic_validation) AS basic
JOIN (SELECT DISTINCT * FROM strict_validation) AS strict USING (topic, "partition", "offset")
GROUP BY 1, 2
