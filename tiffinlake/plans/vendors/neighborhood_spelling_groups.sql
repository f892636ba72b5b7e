WITH RECURSIVE used AS (
    SELECT lower(regexp_replace(typed, '[^[:alnum:]]', '', 'g')) AS spelling, count(*) AS uses
    FROM (SELECT neighborhood AS typed FROM vendor_sheet UNION ALL SELECT home_area FROM app_drivers)
    WHERE spelling <> ''
    GROUP BY ALL
), links AS (
    SELECT a.spelling, b.spelling AS other
    FROM used AS a JOIN used AS b ON levenshtein(a.spelling, b.spelling) <= 1
     AND regexp_replace(a.spelling, '\D', '', 'g') = regexp_replace(b.spelling, '\D', '', 'g')
), chains(spelling, other) AS (
    FROM links
    UNION
    SELECT chains.spelling, links.other FROM chains JOIN links ON links.spelling = chains.other
)
SELECT chains.spelling, own.uses, first(other ORDER BY member.uses DESC, other) AS group_spelling,
       count(*) AS group_size
FROM chains JOIN used AS own ON own.spelling = chains.spelling JOIN used AS member ON member.spelling = other
GROUP BY ALL
