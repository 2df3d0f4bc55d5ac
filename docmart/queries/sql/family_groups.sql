WITH RECURSIVE pairs AS (
    SELECT regexp_replace(cprnr, '[\t-\r\x{85}\pZ-]', '', 'g') AS child,
           regexp_replace(cprnrmor, '[\t-\r\x{85}\pZ-]', '', 'g') AS mother
    FROM requisitions WHERE child <> '' AND mother <> '' AND child <> mother
), links AS (
    SELECT child AS person, mother AS kin FROM pairs UNION SELECT mother, child FROM pairs
), related AS (
    SELECT person, kin FROM links
    UNION
    SELECT related.person, links.kin FROM related JOIN links ON links.person = related.kin
)
SELECT person, min(kin) AS family_id, count(*) AS family_size FROM related GROUP BY person
