-- uses: vendor_clean
WITH worded AS (
    SELECT source_file, source_row_number, ingested_at, commission_rate,
           regexp_split_to_array(regexp_replace(lower(trim(commission_rate, ' ')), ' percent$', ''), '[ -]') AS words,
           ['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine', 'ten', 'eleven', 'twelve',
            'thirteen', 'fourteen', 'fifteen', 'sixteen', 'seventeen', 'eighteen', 'nineteen'] AS small,
           10 + 10 * list_position(['twenty', 'thirty', 'forty', 'fifty', 'sixty', 'seventy', 'eighty', 'ninety'],
                                   words[1]) AS tens,
           CASE len(words) WHEN 1 THEN coalesce(tens, list_position(small, words[1]) - 1)
                           WHEN 2 THEN tens + list_position(small[2:10], words[2]) END AS percent
    FROM vendor_sheet
)
SELECT source_file, source_row_number, ingested_at, vendor_id, commission_rate,
       coalesce(vendor_clean.commission_rate_decimal, worded.percent * 0.01)::DECIMAL(9, 6) AS commission_rate_decimal,
       CASE WHEN vendor_clean.commission_rate_decimal IS NOT NULL THEN 'NUMERIC'
            WHEN worded.percent IS NOT NULL THEN 'WORD'
            WHEN trim(commission_rate, ' ') <> '' THEN 'UNREADABLE' ELSE 'MISSING' END AS rate_source
FROM worded NATURAL JOIN vendor_clean
