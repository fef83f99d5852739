"""Landing-folder reading, JDBC reading with pushed filters, and declared table schemas."""

import os

from headwater.operators import landed
from headwater.session import work_area
from headwater.sources.landing import landing_stream, read_landing_zone
from headwater.sources.tables import DAMS, read_jdbc_table, read_table


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _landing_folder(spark):
    root = _local(work_area(spark, "test_landing"))
    os.makedirs(f"{root}/landing/2024/11/20")
    files = {
        "landing/2024/11/20/a.json": b'[{"dams": []}]',
        "landing/2024/11/20/empty.json": b"",
        "landing/notes/run.txt": b"collection finished",
        "dam_resources.json": b'[{"dams": [{}]}]',
        "landing/2024/_a b.json": b'[{"dams": []}]',
        "landing/.hidden/b.json": b"{}",
    }
    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as f:
            f.write(data)
    return root, files


def test_landing_zone_lists_every_object(spark):
    root, files = _landing_folder(spark)
    objects = read_landing_zone(spark, root)
    got = {r["path"]: bytes(r["content"]) for r in objects.collect()}
    assert got == files
    reasons = {r["path"]: r["reason"] for r in landed.validate_objects(objects).collect()}
    assert reasons["landing/2024/11/20/empty.json"] == "not_json"
    assert reasons["landing/2024/11/20/a.json"] == "ok"
    assert {r["path"]: r["kind"] for r in landed.content_kinds(objects).collect()}["landing/notes/run.txt"] == "text"


def test_landing_stream_sees_new_objects(spark):
    root, files = _landing_folder(spark)
    seen = []
    query = (
        landing_stream(spark, root).writeStream
        .foreachBatch(lambda batch, _: seen.extend(r["path"] for r in batch.collect()))
        .option("checkpointLocation", f"{root}_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sorted(seen) == sorted(p for p, data in files.items() if data and "_a" not in p and ".hidden" not in p)


def test_jdbc_catalog_read_pushes_filters(spark, small_tables):
    db = _local(work_area(spark, "test_jdbc"))
    url = f"jdbc:derby:{db}/catalog;create=true"
    # Derby binds NULL strings as CLOB, which its VARCHAR columns refuse; the read path is under test.
    catalog = read_table(spark, small_tables, "dams").where("dam_id IS NOT NULL AND dam_name IS NOT NULL")
    (catalog.write.format("jdbc").option("url", url).option("dbtable", "dams")
     .option("createTableColumnTypes", "dam_id VARCHAR(32), dam_name VARCHAR(4000)").mode("overwrite").save())
    back = read_jdbc_table(spark, url, "dams", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert back.count() == catalog.count()
    some = catalog.first()["dam_id"]
    narrowed = back.where(back.dam_id == some).select("dam_id", "dam_name")
    plan = narrowed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and some in plan
    assert [r["dam_id"] for r in narrowed.collect()] == [some]
    assert [f.name for f in DAMS.fields][:2] == ["dam_id", "dam_name"]
