-- Counts and smoothed log probabilities of character pairs in English text.
WITH sentences AS (
    SELECT lower(regexp_replace(unnest(string_split(text, chr(10))), '[^A-Za-z ]', '', 'g')) AS sentence
    FROM documents
    WHERE lang = 'en'
), seen AS (
    SELECT pair, count(*) AS times
    FROM (SELECT substr(sentence, unnest(range(1, length(sentence))), 2) AS pair FROM sentences)
    GROUP BY ALL
), possible AS (
    SELECT substr('abcdefghijklmnopqrstuvwxyz ', range // 27 + 1, 1) AS first_char,
        substr('abcdefghijklmnopqrstuvwxyz ', range % 27 + 1, 1) AS second_char
    FROM range(729)
)
SELECT first_char, second_char, coalesce(times, 0) AS pair_count,
    ln((pair_count + 10) / sum(pair_count + 10) OVER (PARTITION BY first_char)) AS log_prob
FROM possible
LEFT JOIN seen ON pair = first_char || second_char
