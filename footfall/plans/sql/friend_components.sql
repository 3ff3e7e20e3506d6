WITH RECURSIVE
@friend_graph
reach(node, other) AS (
  SELECT node, node FROM fg_nodes
  UNION
  SELECT r.node, a.other FROM reach r JOIN fg_adjacent a ON a.node = r.other
),
comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY 1),
sizes AS (SELECT component_id, count(*) AS component_size FROM comp GROUP BY 1)
SELECT c.node AS user_id, c.component_id, s.component_size FROM comp c JOIN sizes s USING (component_id)
