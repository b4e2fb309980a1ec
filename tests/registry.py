"""Query names of the library jobs that take ``(spark, folder)``."""

from clustrum.plans import lines, occupancy, traffic

JOBS = {
    "scaler_fit": occupancy.scaler_fit,
    "standardize": occupancy.standardize,
    "standardize_by_split": occupancy.standardize_by_split,
    "vector_components": occupancy.vector_components,
    "assemble_features": occupancy.assemble_features,
    "feature_profile": occupancy.feature_profile,
    "load_room_readings": occupancy.load_room_readings,
    "kmeans_fit": occupancy.kmeans_fit,
    "kmeans_assign": occupancy.kmeans_assign,
    "cluster_sizes": occupancy.cluster_sizes_job,
    "kmeans_cost": occupancy.kmeans_cost,
    "split_counts": occupancy.split_counts,
    "mismatch_rate": occupancy.mismatch_rate,
    "occupancy_kmeans": occupancy.occupancy_kmeans,
    "occupancy_bisecting": occupancy.occupancy_bisecting,
    "occupancy_kmeans_train_scaling": occupancy.occupancy_kmeans_train_scaling,
    "compare_occupancy_clusterers": occupancy.compare_occupancy_clusterers,
    "algorithm_agreement": occupancy.algorithm_agreement,
    "filter_mismatches": occupancy.filter_mismatches,
    "name_clusters": occupancy.name_clusters,
    "cluster_label_crosstab": occupancy.cluster_label_crosstab,
    "preview_rows": occupancy.preview_rows,
    "cluster_majority_label": occupancy.cluster_majority_label,
    "bisecting_fit": occupancy.bisecting_fit,
    "bisecting_assign": occupancy.bisecting_assign,
    "centers_in_raw_units": occupancy.centers_in_raw_units,
    "nearest_readings_to_centers": occupancy.nearest_readings_to_centers,
    "reading_distance_outliers": occupancy.reading_distance_outliers,
    "room_daily_occupied_share": occupancy.room_daily_occupied_share,
    "label_silhouette": occupancy.label_silhouette,
    "per_room_kmeans": occupancy.per_room_kmeans,
    "load_traffic_readings": traffic.load_traffic_readings,
    "traffic_kmeans": traffic.traffic_kmeans,
    "cluster_centers": traffic.cluster_centers,
    "filter_cluster": traffic.filter_cluster,
    "traffic_cluster_profile": traffic.traffic_cluster_profile,
    "traffic_hourly_cluster_mix": traffic.traffic_hourly_cluster_mix,
    "traffic_segment_cluster_share": traffic.traffic_segment_cluster_share,
    "traffic_bisecting": traffic.traffic_bisecting,
    "traffic_unusual_delays": traffic.traffic_unusual_delays,
    "parse_reading_lines": lines.parse_reading_lines,
    "parse_features": lines.parse_features,
    "parse_keyed": lines.parse_keyed,
    "parse_keyed_quoted": lines.parse_keyed_quoted,
    "project_columns": lines.project_columns,
    "topic_source": lines.topic_source,
    "stream_line_quality": lines.stream_line_quality,
    "decode_topic_messages": lines.decode_topic_messages,
    "dedupe_topic_retries": lines.dedupe_topic_retries,
    "topic_upsert_latest": lines.topic_upsert_latest,
}
