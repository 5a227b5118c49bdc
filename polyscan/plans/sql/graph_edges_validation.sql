SELECT ge.graph_id, ge.src, ge.dst,
  CASE WHEN g.graph_id IS NULL THEN 'unknown_graph'
       WHEN ge.src < 0 OR ge.src >= g.n_nodes OR ge.dst < 0 OR ge.dst >= g.n_nodes THEN 'out_of_range'
       WHEN ge.src = ge.dst THEN 'loop' END AS reason
FROM graph_edges ge LEFT JOIN graphs g ON g.graph_id = ge.graph_id
WHERE g.graph_id IS NULL OR ge.src < 0 OR ge.src >= g.n_nodes OR ge.dst < 0 OR ge.dst >= g.n_nodes OR ge.src = ge.dst
