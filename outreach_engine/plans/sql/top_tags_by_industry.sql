WITH t AS (SELECT DISTINCT company, industry, regexp_replace(item, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tag
    FROM (SELECT company, industry, unnest(regexp_split_to_array(tags, '[,;\r\n]')) AS item FROM processed_companies
          WHERE industry IS NOT NULL AND regexp_replace(industry, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '')
    WHERE regexp_replace(item, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''),
c AS (SELECT industry, tag, count(*) AS n FROM t GROUP BY industry, tag)
SELECT industry, tag, n, CAST(rk AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY industry ORDER BY n DESC, tag) AS rk FROM c) WHERE rk <= 3
