"""Reports follow their tables: grown tables, tables stored as folders, and unusual raw files."""

from __future__ import annotations

import gzip
import os

from conftest import data_dir

from wakeline.plans import model, rollups, streams
from wakeline.sources.position_files import read_position_csv


def test_scores_follow_a_grown_table_and_streams_read_its_folder(spark, scratch):
    positions = spark.read.parquet(os.path.join(data_dir("sf0.001"), "positions.parquet"))
    path = os.path.join(scratch, "positions.parquet")
    positions.where("mmsi % 2 = 0").write.parquet(path)
    before = model.batch_score_job(spark, scratch).count()
    positions.where("mmsi % 2 = 1 or mmsi is null").repartition(2).write.mode("append").parquet(path)
    days = rollups.vessel_day_features(spark, scratch).count()
    assert before < days == model.batch_score_job(spark, scratch).count()
    streamed = streams.stream_dataset_profile(spark, scratch).collect()
    assert streamed == rollups.dataset_profile(spark, scratch).collect()


def test_raw_files_keep_rows_beside_unknown_columns_and_cut_headers(spark, scratch):
    row = "7,100,1,2,3,4,5,6,0,trawler"
    header = "mmsi,timestamp,distance_from_shore,distance_from_port,speed,course,lat,lon,is_fishing,vessel_class"
    text = "\n".join([header, row, "mmsi,timestamp", row])
    with open(os.path.join(scratch, "trawlers.CSV"), "w") as plain:
        plain.write(text)
    with gzip.open(os.path.join(scratch, "trollers.csv.gz"), "wt") as packed:
        packed.write(text)
    rows = read_position_csv(spark, scratch).collect()
    assert sorted((r.gear, r.mmsi, r.speed) for r in rows) == [("trawlers", 7, 3.0)] * 2 + [("trollers", 7, 3.0)] * 2
