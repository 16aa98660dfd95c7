"""Text log files: every line once, numbered in order, however files are cut and whenever they land."""

from tidemark.sources.text import load_text_lines, read_text_lines

# Made-up lines with blanks, a carriage return, an empty line and text beyond ASCII.
ODD = ["a,1", "", "  padded ", "ends with return\r", "naïve,ü", ""]


def put(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + "\n" for line in lines).encode())


def in_order(df):
    return [(r.file, r.line_no, r.line) for r in df.orderBy("arrival_no").collect()]


def expected(files):
    return [(name, i, line) for name, lines in sorted(files.items()) for i, line in enumerate(lines, 1)]


def test_large_files_are_numbered_across_blocks(spark, tmp_path):
    files = {"login/day=1/part 0+1%.csv": ODD, "behavior/b.csv": [f"line {i}" for i in range(3000)]}
    for name, lines in files.items():
        put(tmp_path / "logs" / name, lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, f"file://{tmp_path}/logs")
        assert in_order(df) == expected(files)
        assert df.select("arrival_no").distinct().count() == df.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_later_files_get_larger_numbers(spark, tmp_path):
    root, out = tmp_path / "logs", str(tmp_path / "out")
    put(root / "z.csv", ODD)
    assert in_order(load_text_lines(spark, str(root), out)) == expected({"z.csv": ODD})
    put(root / "a.csv", ["late"])
    for _ in range(2):
        assert in_order(load_text_lines(spark, str(root), out)) == expected({"z.csv": ODD}) + [("a.csv", 1, "late")]
