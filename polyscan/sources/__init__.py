"""Sources and sinks: text edge lists, Parquet tables, output folders."""

from polyscan.sources.edge_text import bad_lines, classify_lines, line_status, parse_edges, read_edge_list

__all__ = ["bad_lines", "classify_lines", "line_status", "parse_edges", "read_edge_list"]
