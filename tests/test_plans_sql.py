"""Every table job against its plain-SQL restatement, on the small tables and on the odd copy
(nulls, repeated rows, repeated keys)."""

import pytest

from oracle import check_against_sql, data_dir
from streamgraph.plans import csv_events, events, feeds, graph, streams

PAIRS = [
    (events.event_sequence, events.EVENT_SEQUENCE_SQL),
    (events.decayed_event_counts, events.DECAYED_COUNTS_SQL),
    (events.hottest_events, events.TOP_ITEMS_SQL),
    (events.event_counts, events.ITEM_COUNTS_SQL),
    (events.decayed_counts_upsert, events.DECAYED_COUNTS_MERGE_SQL),
    (events.decayed_event_history, events.DECAYED_TOP_K_HISTORY_SQL),
    (events.exact_event_history, events.EXACT_TOP_K_HISTORY_SQL),
    (events.event_rank_trajectories, events.RANK_TRAJECTORIES_SQL),
    (events.events_ever_on_top, events.EVER_TOP_ITEMS_SQL),
    (events.event_top_k_agreement, events.TOP_K_AGREEMENT_SQL),
    (events.event_gaps, events.INTERARRIVAL_GAPS_SQL),
    (events.late_events, events.LATE_ROWS_SQL),
    (events.decayed_counts_without_late, events.DECAYED_COUNTS_LATE_DROPPED_SQL),
    (events.event_log_quality, events.EVENT_LOG_QUALITY_SQL),
    (feeds.read_bit_lines, feeds.READ_BIT_LINES_SQL),
    (feeds.read_item_lines, feeds.READ_ITEM_LINES_SQL),
    (feeds.stream_line_rejects, feeds.STREAM_LINE_REJECTS_SQL),
    (feeds.bit_feed_quality, feeds.BIT_FEED_QUALITY_SQL),
    (feeds.exact_ones, feeds.EXACT_ONES_SQL),
    (feeds.whole_feed_exact_ones, feeds.WHOLE_FEED_EXACT_ONES_SQL),
    (feeds.rolling_ones, feeds.ROLLING_ONES_SQL),
    (feeds.whole_feed_rolling_ones, feeds.WHOLE_FEED_ROLLING_ONES_SQL),
    (feeds.dgim_buckets, feeds.DGIM_BUCKETS_SQL),
    (feeds.dgim_estimate, feeds.DGIM_ESTIMATE_SQL),
    (feeds.dgim_estimate_conditional, feeds.DGIM_CONDITIONAL_ESTIMATE_SQL),
    (feeds.dgim_history, feeds.DGIM_HISTORY_SQL),
    (feeds.whole_feed_dgim_history, feeds.WHOLE_FEED_DGIM_HISTORY_SQL),
    (feeds.dgim_count_error, feeds.COUNT_ERROR_SQL),
    (feeds.whole_feed_count_error, feeds.WHOLE_FEED_COUNT_ERROR_SQL),
    (feeds.item_feed_decayed_history, feeds.ITEM_FEED_DECAYED_TOP5_HISTORY_SQL),
    (feeds.item_feed_exact_history, feeds.ITEM_FEED_EXACT_TOP5_HISTORY_SQL),
    (feeds.item_feed_agreement, feeds.ITEM_FEED_TOP5_AGREEMENT_SQL),
    (csv_events.read_event_csv_job, csv_events.READ_EVENT_CSV_SQL),
    (csv_events.event_csv_rejects_job, csv_events.EVENT_CSV_REJECTS_SQL),
    (csv_events.csv_event_counts, csv_events.CSV_ITEM_COUNTS_SQL),
    (csv_events.csv_exact_history, csv_events.CSV_EXACT_TOP5_HISTORY_SQL),
    (csv_events.csv_trending_agreement, csv_events.CSV_TRENDING_AGREEMENT_SQL),
    (csv_events.csv_replay_gaps, csv_events.CSV_REPLAY_GAPS_SQL),
    (graph.undirected_edges, graph.UNDIRECTED_SQL),
    (graph.vertex_degrees, graph.DEGREES_SQL),
    (graph.pruned_vertices, graph.PRUNED_VERTICES_SQL),
    (graph.pruned_edges, graph.PRUNED_EDGES_SQL),
    (graph.adjacency_entries, graph.ADJACENCY_SQL),
    (graph.laplacian_entries, graph.LAPLACIAN_SQL),
    (graph.normalized_laplacian_entries, graph.NORMALIZED_LAPLACIAN_SQL),
    (graph.member_circle_labels, graph.MEMBER_CIRCLE_LABELS_SQL),
    (graph.circle_name_variants, graph.CIRCLE_NAME_VARIANTS_SQL),
    (graph.circle_summary_job, graph.CIRCLE_SUMMARY_SQL),
    (graph.circle_suggestions, graph.CIRCLE_SUGGESTIONS_SQL),
    (graph.read_edge_files_job, graph.READ_EDGE_FILES_SQL),
    (graph.edge_line_rejects_job, graph.EDGE_LINE_REJECTS_SQL),
    (graph.dataset_undirected_edges, graph.DATASET_EDGES_SQL),
    (graph.dataset_prune_summary, graph.DATASET_PRUNE_SUMMARY_SQL),
    (graph.dataset_graph_profile, graph.DATASET_GRAPH_PROFILE_SQL),
    (streams.dgim_stream_estimates, feeds.DGIM_ESTIMATE_SQL),
    (streams.dgim_stream_latest_buckets, feeds.DGIM_BUCKETS_SQL),
    (streams.dgim_whole_feed_stream, streams.WHOLE_FEED_STREAM_SQL),
    (streams.item_decay_stream, streams.ITEM_DECAY_STREAM_SQL),
    (streams.item_decay_latest_top5, streams.ITEM_DECAY_LATEST_TOP5_SQL),
    (streams.event_decay_stream, streams.EVENT_DECAY_STREAM_SQL),
    (streams.csv_decay_stream, streams.CSV_DECAY_STREAM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    check_against_sql(job(spark, folder), sql, folder)
