-- Payment codes: full-width forms U+FF01..U+FF5E read as ASCII U+0021..U+007E,
-- blanks trimmed, upper case, and the words CASH and CARD read as CSH and CRD.
WITH {counted_trips},
coded AS (
    SELECT *, upper(trim(translate(payment_type,
                   '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～',
                   '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~'))) AS code
    FROM counted_trips
)
SELECT CASE code WHEN 'CASH' THEN 'CSH' WHEN 'CARD' THEN 'CRD' ELSE code END AS payment_type,
       count(*) AS trips,
       CAST(sum(total_amount) AS DOUBLE) AS revenue,
       CAST(sum(tip_amount) AS DOUBLE) AS tips
FROM coded GROUP BY 1
