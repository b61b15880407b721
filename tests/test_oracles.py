"""Every query that has a SQL statement of its result must return exactly the SQL's rows.

The dirty tables (nulls, repeats, malformed lines) run every query; the
0.01 scale runs a representative subset.
"""

from __future__ import annotations

import pytest

from rows import duck_rows, same_rows
from sparktally.plans import cells, graphs, links, sentences, vectors

QUERIES = {
    "link_edges": (links.link_edges, links.LINK_EDGES_SQL),
    "malformed_link_lines": (links.malformed_link_lines, links.MALFORMED_LINK_LINES_SQL),
    "page_in_degree": (links.page_in_degree, links.PAGE_IN_DEGREE_SQL),
    "in_degree_distribution": (links.in_degree_distribution, links.IN_DEGREE_DISTRIBUTION_SQL),
    "orphan_pages": (links.orphan_pages, links.ORPHAN_PAGES_SQL),
    "top_popular_links": (links.top_popular_links, links.TOP_POPULAR_LINKS_SQL),
    "league_pages": (links.league_pages, links.LEAGUE_PAGES_SQL),
    "league_links": (links.league_links, links.LEAGUE_LINKS_SQL),
    "league_in_degree": (links.league_in_degree, links.LEAGUE_IN_DEGREE_SQL),
    "popularity_league": (links.popularity_league, links.POPULARITY_LEAGUE_SQL),
    "league_positions": (links.league_positions, links.LEAGUE_POSITIONS_SQL),
    "top_league_pages": (links.top_league_pages, links.TOP_LEAGUE_PAGES_SQL),
    "link_out_degree": (links.link_out_degree, links.LINK_OUT_DEGREE_SQL),
    "missing_pages": (links.missing_pages, links.MISSING_PAGES_SQL),
    "friend_edges": (graphs.friend_edges, graphs.FRIEND_EDGES_SQL),
    "malformed_friend_lines": (graphs.malformed_friend_lines, graphs.MALFORMED_FRIEND_LINES_SQL),
    "friend_suggestions": (graphs.friend_suggestions, graphs.FRIEND_SUGGESTIONS_SQL),
    "friend_triangles": (graphs.friend_triangles, graphs.FRIEND_TRIANGLES_SQL),
    "connected_components": (graphs.connected_components, graphs.CONNECTED_COMPONENTS_SQL),
    "component_sizes": (graphs.component_sizes, graphs.COMPONENT_SIZES_SQL),
    "road_edges": (graphs.road_edges, graphs.ROAD_EDGES_SQL),
    "malformed_road_lines": (graphs.malformed_road_lines, graphs.MALFORMED_ROAD_LINES_SQL),
    "shortest_weighted_paths": (graphs.shortest_weighted_paths, graphs.SHORTEST_WEIGHTED_PATHS_SQL),
    "shortest_hops": (graphs.shortest_hops, graphs.SHORTEST_HOPS_SQL),
    "shortest_vertex_cost": (graphs.shortest_vertex_cost, graphs.SHORTEST_VERTEX_COST_SQL),
    "hop_distance_histogram": (graphs.hop_distance_histogram, graphs.HOP_DISTANCE_HISTOGRAM_SQL),
    "link_components": (graphs.link_components, graphs.LINK_COMPONENTS_SQL),
    "sentence_tokens": (sentences.sentence_tokens, sentences.SENTENCE_TOKENS_SQL),
    "sentence_word_counts": (sentences.sentence_word_counts, sentences.SENTENCE_WORD_COUNTS_SQL),
    "rejected_cell_puts": (cells.rejected_cell_puts, cells.REJECTED_CELL_PUTS_SQL),
    "cell_current_values": (cells.cell_current_values, cells.CELL_CURRENT_VALUES_SQL),
    "cell_scan_columns": (cells.cell_scan_columns, cells.CELL_SCAN_COLUMNS_SQL),
    "cell_family_map": (cells.cell_family_map, cells.CELL_FAMILY_MAP_SQL),
    "cells_as_of": (cells.cells_as_of, cells.CELLS_AS_OF_SQL),
    "profile_table": (cells.profile_table, cells.PROFILE_TABLE_SQL),
    "car_vectors": (vectors.car_vectors, vectors.CAR_VECTORS_SQL),
    "sample_vectors": (vectors.sample_vectors, vectors.SAMPLE_VECTORS_SQL),
    "malformed_car_lines": (vectors.malformed_car_lines, vectors.MALFORMED_CAR_LINES_SQL),
    "malformed_sample_lines": (vectors.malformed_sample_lines, vectors.MALFORMED_SAMPLE_LINES_SQL),
}

AT_SCALE = [
    "cells_as_of", "friend_suggestions", "friend_triangles",
     "link_edges", "popularity_league",
    "league_positions", "connected_components", "shortest_weighted_paths", "shortest_hops",
    "sentence_word_counts", "cell_scan_columns", "malformed_friend_lines", "malformed_road_lines",
    "malformed_car_lines", "malformed_sample_lines",
]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_on_dirty_tables(spark, odd, name):
    fn, sql = QUERIES[name]
    same_rows(fn(spark, odd), duck_rows(odd, sql), rel=1e-9)


@pytest.mark.parametrize("name", AT_SCALE)
def test_matches_sql_at_scale(spark, sf01, name):
    fn, sql = QUERIES[name]
    same_rows(fn(spark, sf01), duck_rows(sf01, sql), rel=1e-9)
