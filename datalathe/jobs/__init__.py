"""Runnable jobs: each reads input files, writes its results to an output directory and returns a short report.

Every function listed here is a subcommand of ``python -m datalathe``, with its keyword-only arguments as options.
Input paths ending in ``.parquet`` are read as Parquet; other paths are read in the text format the job specifies.
"""

from datalathe.jobs import (
    anomalies,
    experiments,
    features,
    graphs,
    images,
    language,
    matching,
    models,
    pages,
    queries,
    roll,
)

JOBS = [
    queries.run_query,
    roll.load_roll,
    roll.profile_table,
    roll.construction_report,
    roll.price_study,
    roll.parse_postal_file,
    roll.build_locations,
    roll.geocode_sales,
    roll.map_prices,
    roll.estimate_prices,
    pages.scrape_faculty,
    pages.look_up_member,
    pages.split_pages,
    matching.match_catalogs,
    matching.find_similar_listings,
    matching.dedupe_listings,
    anomalies.encode_connections,
    anomalies.detect_anomalies,
    anomalies.tune_detector,
    anomalies.serve_detector,
    anomalies.track_server_windows,
    anomalies.compare_windows,
    anomalies.predict_failures,
    experiments.analyse_search_log,
    experiments.match_subjects,
    experiments.model_treatment_effect,
    experiments.reweigh_decisions,
    features.validate_tables,
    features.build_shopper_features,
    features.forecast_buyers,
    features.recommend,
    graphs.analyse_network,
    graphs.measure_paths,
    graphs.find_bridges,
    graphs.rank_influencers,
    graphs.index_graph,
    graphs.load_graphml,
    models.train_models,
    models.explain_models,
    models.train_ensemble,
    models.apply_ensemble,
    models.summarise_runs,
    language.annotate_phrases,
    language.annotate_grammar,
    language.extract_phrases,
    language.prepare_sequences,
    language.train_sentiment,
    language.score_sentiment,
    language.screen_toxicity,
    language.find_topics,
    language.weigh_terms,
    language.factorise_topics,
    language.explore_words,
    language.link_neighbors,
    language.build_index,
    language.search_index,
    images.normalize_images,
    images.label_photos,
    images.classify_images,
    images.regress_boxes,
    images.evaluate_detections,
]
