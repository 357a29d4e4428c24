from pmqc.llm.line_dedup import LINE_DEDUP_SQL, drop_repeated_lines, line_dedup_report
from tests.llm.tables import plain, rows_by_sql

SCHEMA = "doc_id long, text string, line string, pos int"


def test_matches_sql(spark, sf001):
    assert plain(line_dedup_report(spark, sf001).collect()) == plain(rows_by_sql(sf001, LINE_DEDUP_SQL))


def kept(spark, rows, **options):
    df = spark.createDataFrame([(d, t, "clash", 5) for d, t in rows], SCHEMA)
    out = drop_repeated_lines(df, **options)
    assert out.columns == [*df.columns, "_n_lines", "_n_dropped"]
    return plain((r.doc_id, r.text, r["_n_lines"], r["_n_dropped"]) for r in out.collect())


def test_lines_stay_in_the_smallest_document(spark):
    rows = [
        (3, "Shared footer line\nown words here\n  SHARED footer LINE\t"),
        (2, "first\n shared footer line \nshared footer line\n"),
        (5, "shared footer line"),
        (6, "short\nshort"),
        (7, "short"),
        (8, None),
        (9, ""),
    ]
    assert kept(spark, rows) == plain([
        (3, "own words here", 3, 2),
        (2, "first\n shared footer line \nshared footer line\n", 4, 0),
        (5, "", 1, 1),
        (6, "short\nshort", 2, 0),
        (7, "short", 1, 0),
        (8, None, 1, 0),
        (9, "", 1, 0),
    ])


def test_only_white_space_at_the_very_end_is_ignored(spark):
    rows = [(1, "some line here \u2028"), (2, "some line here\u2028"), (3, "some line here\u2028 \r")]
    assert kept(spark, rows) == plain([(1, "some line here \u2028", 1, 0), (2, "some line here\u2028", 1, 0), (3, "", 1, 1)])


def test_repeated_ids_count_once_and_missing_ids_come_last(spark):
    rows = [(1, "a line of text\nx"), (1, "a line of text\ny"), (None, "another long line"), (None, "another long line"), (4, "third long line\nq"), (None, "third long line\nq")]
    assert kept(spark, rows) == plain([
        (1, "a line of text\nx", 2, 0), (1, "a line of text\ny", 2, 0), (None, "another long line", 1, 0),
        (None, "another long line", 1, 0), (4, "third long line\nq", 2, 0), (None, "q", 2, 1)])


def test_higher_threshold_and_empty_table(spark):
    rows = [(i, f"in three documents\n{'in two documents' if i < 2 else i}") for i in range(3)]
    assert kept(spark, rows, min_docs=3)[1][1] == "in two documents"
    assert kept(spark, []) == []
