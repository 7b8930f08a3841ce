"""Rankings that start from text folders, and rankings taken up again from what a stopped run wrote."""

import pytest

from linkrank.plans import ranking, snapshots
from linkrank.sources.iterations import IterationWriter
from linkrank.sources.textfiles import read_lines

# Made-up links; some ids hold delimiters of the text formats.
LINKS = [("a,1", "b"), ("a,1", "(c)"), ("b", "a,1"), ("b", "50%2C"), ("(c)", "b"), ("(c)", "b"), ("d", "a,1"), ("50%2C", "d")]


@pytest.fixture()
def lines(spark, scratch):
    spark.createDataFrame([("\t".join(x),) for x in LINKS] + [("no link",)], "value string").repartition(2).write.text(f"{scratch}/edges")
    return read_lines(spark, f"{scratch}/edges")


def _ranks(df):
    return {r.url: r.rank for r in df.collect()}


@pytest.mark.parametrize("start,resume,folder", [
    (ranking.write_open_ranking, snapshots.resume_open_text, "ranking"),
    (ranking.write_closed_ranking, snapshots.resume_closed_text, "")])
def test_stopped_ranking_ends_as_an_uninterrupted_one(spark, scratch, lines, start, resume, folder):
    whole = _ranks(start(lines, f"{scratch}/whole", iterations=5, damping=0.7))
    start(lines, f"{scratch}/part", iterations=2, damping=0.7)
    resume(spark, f"{scratch}/part/{folder}", iterations=3, damping=0.7)
    again = _ranks(resume(spark, f"{scratch}/part/{folder}", iterations=5, damping=0.7))
    assert again.keys() == whole.keys() == {x for link in LINKS for x in link}
    assert again == pytest.approx(whole)
    assert [r.line for r in spark.read.parquet(f"{scratch}/part/quarantine").collect()] == ["no link"]


def test_unfinished_folder_is_not_replaced(spark, scratch, lines):
    ranking.write_open_ranking(lines, f"{scratch}/run", iterations=1)
    spark.createDataFrame([("cut o",)], "value string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(f"{scratch}/run/ranking/iter02")
    with pytest.raises(Exception, match="iter02"):
        snapshots.resume_open_text(spark, f"{scratch}/run/ranking", iterations=2)
    got = snapshots.resume_open_text(spark, f"{scratch}/run/ranking", iterations=2, out_dir=f"{scratch}/rest")
    assert got.count() == 5
    assert [r.line for r in read_lines(spark, f"{scratch}/run/ranking/iter02").collect()] == ["cut o"]


def test_closed_iterations_are_saved_without_moving_urls(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([("f", i, "\t".join(x)) for i, x in enumerate([*LINKS, ("e", "b")])], "file string, line_no long, line string")
    moved, write = [], IterationWriter.write
    monkeypatch.setattr(IterationWriter, "write", lambda self, ranks, path: moved.append(ranks.columns) or write(self, ranks, path))
    ranks = _ranks(ranking.write_closed_ranking(lines, f"{scratch}/run", iterations=1))
    assert len(moved) == 1 and "url" not in moved[0]
    saved = {x[0]: x[1:] for x in (r.line.split("\t") for r in read_lines(spark, f"{scratch}/run/pagerank_data_1").collect())}
    assert {k: v[1] for k, v in saved.items()} == {
        "a%2C1": "{(%28c%29),(b)}", "b": "{(50%252C),(a%2C1)}", "%28c%29": "{(b),(b)}", "d": "{(a%2C1)}", "50%252C": "{(d)}", "e": "{(b)}"}
    assert saved["e"][0] == "" and ranks["e"] is None
    assert float(saved["b"][0]) == ranks["b"] == pytest.approx(0.15 + 0.85 * 2.5)
