"""Lines that lost their quotes are repaired or left alone. All lines are made up for the test."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import feeds, overwide
from ledgerlake.sources.tables import read_table


def test_own_rejects_are_repaired_in_place(spark, tmp_path):
    rnd, at = random.Random(4), dt.datetime(2024, 1, 1)
    texts = ["Id,Name,Note,Kind"]
    for i in range(400):
        name = rnd.choice(["Oak", "Elm"]) + rnd.choice(["", ", East"])
        texts.append(f'{i},"{name}",{rnd.choice("xyz")}{rnd.randint(1, 9)},{rnd.choice(["big", "small"])}')
    # Clear, too wide for any column, and two ways to divide it.
    texts += ["900,Oak, East,x1,big", "901,Oak,x1,big,extra", '902,"Elm, East, Hill",x1,y2,big', "903,Oak,,,,big"]
    rows = [("L", "Place.csv", i, t.encode(), at) for i, t in enumerate(texts)] + [("L", "Other.csv", i, t.encode(), at) for i, t in enumerate(["a,b", "1,2,3"])]
    feeds.ingest(spark, spark.createDataFrame(rows, feeds.FEED_SCHEMA), str(tmp_path))
    repaired = overwide.recover_rejects(spark, str(tmp_path)).collect()
    assert [[f.value for f in r.repaired] for r in repaired] == [["900", "Oak, East", "x1", "big"]]
    assert feeds.read_dataset(spark, str(tmp_path), "Place").count() == 401
    assert {r.line_no for r in feeds.read_rejects(spark, str(tmp_path)).where("dataset = 'Place'").collect()} == {402, 403, 404}
    assert overwide.recover_rejects(spark, str(tmp_path)).count() == 0


def test_pieces_are_tried_in_few_columns(monkeypatch):
    tried, chance = [], overwide._log_chance
    monkeypatch.setattr(overwide, "_log_chance", lambda *asked: tried.append(asked) or chance(*asked))
    seen = lambda value: overwide.Seen({value: 99}, {}, 99)
    columns = [overwide.Known(seen(f"v{i}"), None, -math.inf, 0.0) for i in range(60)]
    columns[30] = overwide.Known(seen("v30"), seen("more"), math.log(0.5), math.log(0.5))
    fields = [f"v{i}" for i in range(60)]
    fields[30] = "v30,more"
    pieces = ",".join(fields).split(",")
    assert overwide.divide(pieces, ["a"] * 61, columns) == fields
    assert len(tried) <= 4 * len(pieces)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_lines_without_quotes_come_out_as_before(spark, data_dir, folder):
    parsed = feeds.parse_feed(read_table(spark, f"{data_dir}/{folder}", "feed_lines"))[1].where("reason is null and delimiter = ','")
    fields = overwide.without_spaces(F.col("fields"))
    wide = parsed.where(F.exists("fields", lambda f: f.contains(","))).select("dataset", "columns", fields.alias("true"), F.split(F.array_join(fields, ","), ",", -1).alias("pieces"))
    rows = overwide.recover_fields(wide, overwide.learn_columns(parsed)).collect()
    given = [r for r in rows if r.fields]
    assert len(given) >= 0.9 * len(rows) > 0
    assert sum(r.fields == r.true for r in given) >= 0.95 * len(given)
    assert all(",".join(r.fields) == ",".join(r.pieces) for r in given)
