-- The most common last three pages before a session's first cart add.
SELECT row_number() OVER (ORDER BY sessions DESC, route)::INT AS route_rank, route, sessions,
       sessions / sum(sessions) OVER () AS session_share
FROM (SELECT array_to_string(walk[greatest(1, len(walk) - 2):], ' > ') AS route, count(*) AS sessions
      FROM cart_walks WHERE ends_in_cart GROUP BY route)
QUALIFY route_rank <= 100
