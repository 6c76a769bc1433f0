import json
import os
import tempfile

from layerflow.sources.rest import PagedFeedSource, records_of_pages
from layerflow.workspace import ship_library


def test_paged_feed_reads_every_page_across_partitions(spark):
    ship_library(spark)
    folder = tempfile.mkdtemp(prefix="pages-")
    # Made-up feed pages for the test: two full pages, then an empty one.
    pages = {1: [{"id": "a", "state": "Oregon", "longitude": 1.5}, {"id": "b", "state": None}],
             2: [{"id": "c", "latitude": -2.0}], 3: []}
    for n, recs in pages.items():
        with open(os.path.join(folder, f"page-{n}.json"), "w") as fh:
            json.dump(recs, fh)
    spark.dataSource.register(PagedFeedSource)
    df = (spark.read.format("paged_feed").option("url", f"file://{folder}/page-{{page}}.json")
          .option("first", 1).option("last", 3).option("partitions", 2).option("pause_seconds", 0).load())
    assert df.rdd.getNumPartitions() == 2
    recs = {r.id: r for r in records_of_pages(df).collect()}
    assert sorted(recs) == ["a", "b", "c"]
    assert recs["a"].longitude == 1.5 and recs["b"].state is None and recs["c"].page_no == 2
