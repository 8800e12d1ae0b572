SELECT row_key, count(*) AS puts, count(DISTINCT content) AS variants, max(put_no) AS winning_put_no
FROM (SELECT row_key, put_no, row(*COLUMNS(* EXCLUDE (put_no))) AS content FROM keyed_puts)
GROUP BY row_key
HAVING puts > 1
