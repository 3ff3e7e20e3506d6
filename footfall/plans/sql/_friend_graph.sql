fg_visitors AS (SELECT DISTINCT * FROM visitor),
fg_nodes AS (SELECT DISTINCT lower(user_id) AS node FROM fg_visitors WHERE user_id IS NOT NULL),
fg_pieces AS (
  SELECT lower(user_id) AS src, regexp_replace(unnest(string_split(friends, ',')), '^\s+|\s+$', '', 'g') AS piece
  FROM fg_visitors WHERE user_id IS NOT NULL
),
fg_edges AS (
  SELECT DISTINCT src, lower(piece) AS dst FROM fg_pieces
  WHERE piece <> '' AND piece <> 'None' AND lower(piece) <> src AND lower(piece) IN (SELECT node FROM fg_nodes)
),
fg_undirected AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM fg_edges),
fg_adjacent AS (SELECT a AS node, b AS other FROM fg_undirected UNION ALL SELECT b, a FROM fg_undirected)
