-- Each link in both directions.
SELECT tid_a AS tid, tid_b AS neighbour FROM link_rows
UNION
SELECT tid_b, tid_a FROM link_rows
