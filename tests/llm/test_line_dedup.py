from allocstar.llm.line_dedup import remove_repeated_lines


def test_later_occurrences_of_three_lines_go(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\nc \nd\ny"), (3, "b\nc\nq"), (4, "a\nb\nc\nd\ne"), (5, None), (6, ""),
            (7, "\n\n\n\n\n"), (8, "r\nr\nr\nr\nr"), (9, "a\nb\nc\nd\ne"), (9, "a\nb\nc\nd\ne"), (None, "k\nl\nm"), (10, "k\nl\nm\n")]
    df = spark.createDataFrame([(i, t, "s", -1) for i, t in rows], "doc_id long, text string, line string, removed_lines int")
    got = remove_repeated_lines(df)
    assert got.columns == df.columns
    kept = sorted(((r["doc_id"] or 0, r["text"], r["removed_lines"]) for r in got.collect()), key=str)
    assert kept == sorted([(1, "a\nb\nc\nd\ne", []), (2, "x\ny", [1, 2, 3]), (3, "b\nc\nq", []), (4, "", [0, 1, 2, 3, 4]),
                           (5, None, []), (6, "", []), (7, "\n\n\n\n\n", []), (8, "r", [1, 2, 3, 4]),
                           (9, "", [0, 1, 2, 3, 4]), (9, "", [0, 1, 2, 3, 4]), (0, "k\nl\nm", []), (10, "", [0, 1, 2])], key=str)


def test_no_repeats_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a\nb\nc"), (2, "d\ne\nf")], "doc_id long, text string")
    assert {r["text"] for r in remove_repeated_lines(df).collect()} == {"a\nb\nc", "d\ne\nf"}
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_long_lines_and_short_texts_repeat_without_their_neighbours(spark):
    one = " ".join(f"w{i}" for i in range(51))
    two = " ".join(f"u{i}" for i in range(30)) + "\n" + " ".join(f"v{i}" for i in range(30))
    rows = [(1, "short"), (2, "short"), (3, "two\nlines"), (4, "two\nlines"), (5, f"a\n{one}\nb\n{two}\nc"), (6, f"d\n{one}\ne"),
            (7, f"f\n{two}\ng"), (8, one), (9, "h\nshort\ni\ntwo\nlines\nj"), (10, "two\nk"), (11, "two\nl")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {r["doc_id"]: r["text"] for r in got.collect()}
    assert kept == {**dict(rows), 2: "", 4: "", 6: "d\ne", 7: "f\ng", 8: ""}
