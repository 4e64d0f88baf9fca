"""Run one job from the command line, for example under spark-submit:

    spark-submit --py-files strata.zip strata/__main__.py gold_domain_directory /data/catalog
    python -m strata full_refresh /data/catalog --show 20

The session comes from the launcher's configuration (master, warehouse,
checkpoint folder).  Jobs that write tables or files write them; the result
DataFrame is then shown or, with ``--out``, saved as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from strata.plans import catalog, crawls, documentation, entities, growth, legacy, lineage, profiles, publish, refresh
from strata.streaming import jobs as streams

JOBS = {
    "gold_domain_directory": legacy.run_gold_domain_directory,
    "gold_catalog_summary": catalog.run_gold_catalog_summary,
    "gold_data_dictionaries": crawls.run_gold_data_dictionaries,
    "bronze_schema_extract": crawls.run_bronze_schema_extract,
    "bronze_entity_extract": entities.run_bronze_entity_extract,
    "silver_entity_extract": legacy.run_silver_entity_extract,
    "latest_table_documents": crawls.run_latest_table_documents,
    "user_current_upsert": entities.run_user_current_upsert,
    "team_current_upsert": entities.run_team_current_upsert,
    "crawl_quarantine": crawls.run_crawl_quarantine,
    "crawl_request_plan": crawls.run_crawl_request_plan,
    "schema_change_log": crawls.run_schema_change_log,
    "table_crawl_summary": crawls.run_table_crawl_summary,
    "similar_table_pairs": profiles.run_similar_table_pairs,
    "table_domain_classifier": profiles.run_table_domain_classifier,
    "streaming_crawl_landing": streams.run_streaming_crawl_landing,
    "streaming_user_upsert": streams.run_streaming_user_upsert,
    "hourly_crawl_counts_stream": streams.run_hourly_crawl_counts_stream,
    "full_refresh": refresh.run_full_refresh,
    "bronze_catalog_publish": publish.run_bronze_catalog_publish,
    "view_pii_exposure": lineage.run_view_pii_exposure,
    "broken_view_columns": lineage.run_broken_view_columns,
    "catalog_growth_monthly": growth.run_catalog_growth,
    "domain_membership_changes": growth.run_domain_membership_changes,
    "table_search_ranked": documentation.run_table_search,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description="Run a catalog metadata job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="save the job's result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
