WITH
@friend_graph
deg AS (SELECT node, count(*) AS degree FROM fg_adjacent GROUP BY 1),
tri AS (
  SELECT x.a AS p, x.b AS q, y.b AS r FROM fg_undirected x
  JOIN fg_undirected y ON y.a = x.a AND y.b > x.b
  JOIN fg_undirected z ON z.a = x.b AND z.b = y.b
),
per AS (SELECT node, count(*) AS triangles FROM (SELECT p AS node FROM tri UNION ALL SELECT q FROM tri UNION ALL SELECT r FROM tri) t GROUP BY 1)
SELECT n.node AS user_id, coalesce(d.degree, 0) AS degree, coalesce(p.triangles, 0) AS triangles,
       CASE WHEN coalesce(d.degree, 0) >= 2 THEN coalesce(p.triangles, 0) / (d.degree * (d.degree - 1) / 2.0) END AS clustering
FROM fg_nodes n LEFT JOIN deg d USING (node) LEFT JOIN per p USING (node)
