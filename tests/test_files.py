"""Reading delimited files from disk: per-file encoding, quoting and malformed lines.

The files are made up for the test.
"""

from __future__ import annotations

import tempfile

from starmart.sources.files import file_encodings, read_delimited


def _write(folder: str, name: str, data: bytes) -> str:
    path = f"{folder}/{name}"
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_read_delimited_mixed_encodings(spark):
    folder = tempfile.mkdtemp(prefix="starmart-files-")
    a = _write(folder, "a.csv", "﻿REG;NOME;UF\nR1;\"Saúde; Vida\";CE\nR2;\"Dizem \"\"ótima\"\"\";\n"
               "R3;curta\nR9;a;b;c\n".encode("utf-8"))
    b = _write(folder, "b.csv", "REG;NOME;UF;EXTRA\nR4;São João;PE;x\n".encode("latin-1"))
    c = _write(folder, "c.csv", b"REG;NOME\nR5;plain ascii\n")

    encodings = {r["file_path"].rsplit("/", 1)[-1]: (r["encoding"], r["lines"], bytes(r["first_line"]))
                 for r in file_encodings(spark, [a, b, c]).collect()}
    assert encodings == {"a.csv": ("UTF-8", 5, b"REG;NOME;UF"),
                         "b.csv": ("ISO-8859-1", 2, b"REG;NOME;UF;EXTRA"),
                         "c.csv": ("UTF-8", 2, b"REG;NOME")}

    df = read_delimited(spark, [a, b, c])
    assert set(df.columns) == {"REG", "NOME", "UF", "EXTRA"}
    rows = sorted((r["REG"], r["NOME"], r["UF"], r["EXTRA"]) for r in df.collect())
    assert rows == [("R1", "Saúde; Vida", "CE", None), ("R2", 'Dizem "ótima"', None, None),
                    ("R4", "São João", "PE", "x"), ("R5", "plain ascii", None, None)]

    kept = read_delimited(spark, [a], drop_malformed=False)
    assert kept.count() == 4


def test_count_one_column_and_all_columns_come_from_the_same_rows(spark, tmp_path):
    path = _write(str(tmp_path), "a.csv", b"A;B\n1;x\nbad\n2;y\n1;2;3\nA;B\n")
    df = read_delimited(spark, [path])
    assert df.count() == df.select("A").count() == len(df.select("B").collect()) == 3
    assert sorted(map(tuple, df.collect())) == [("1", "x"), ("2", "y"), ("A", "B")]


def test_inferred_types_fit_all_values(spark, tmp_path):
    path = _write(str(tmp_path), "a.csv", b"I;D;T;S;E\n1;1.5;2024-01-31;x;\n;2;2024-02-01;1;\n")
    assert [t for _, t in read_delimited(spark, [path], infer_schema=True).dtypes] == [
        "int", "double", "date", "string", "string"]
