"""Downloaded CSV files as line tables: decoding, sanitizing, profiling and
typed, validated loading.

Input rows are ``(file_path, line_no, raw)``: the bytes of one physical line.
Every step is a column expression, so a file's lines are processed wherever
they sit; nothing gathers a whole file into one task except the ordered
text writer, which streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import (
    basename, drop_one_cr, latin1, normalize_amount_fields, parse_csv_fields, transcode, ustrip,
)

LEDGER_FIELDS = ["data_referencia", "registro_ans", "cd_conta_contabil", "descricao",
                 "saldo_inicial", "saldo_final"]

# Registry export columns in file order, with the length limit of each text
# column (None: no limit). registro_ans is an integer, data_registro_ans a date.
REGISTRY_FIELDS = [
    ("registro_ans", None), ("cnpj", 20), ("razao_social", 255), ("nome_fantasia", 255),
    ("modalidade", 100), ("logradouro", 255), ("numero", 50), ("complemento", 255),
    ("bairro", 100), ("cidade", 100), ("uf", 2), ("cep", 20), ("ddd", 5), ("telefone", 20),
    ("fax", 20), ("endereco_eletronico", 255), ("representante", 255),
    ("cargo_representante", 100), ("regiao_comercializacao", 50), ("data_registro_ans", None),
]

REGISTRY_EXPORT_NAME = "Relatorio_cadop.csv"


def is_ledger_file(path: Column | str = "file_path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.contains("/demonstracoes_contabeis/") & F.lower(p).endswith(".csv")


def is_registry_export(path: Column | str = "file_path") -> Column:
    return basename(path) == REGISTRY_EXPORT_NAME


def decode_lines(lines: DataFrame) -> DataFrame:
    """Every line's bytes read as Latin-1; nothing else changes."""
    return lines.select("file_path", "line_no", latin1("raw").alias("line"))


def clean_ledger_lines(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Sanitize ledger files: decode (Latin-1 unless told otherwise), strip,
    drop blank data lines, and turn decimal commas into points in the two
    amount fields.

    Line 0 (the header) is kept as it is after stripping.
    """
    decoded = lines.where(is_ledger_file()).select("file_path", "line_no",
                                                   transcode("raw", encoding).alias("line"))
    return sanitize_lines(decoded)


def sanitize_lines(text_lines: DataFrame) -> DataFrame:
    """Strip decoded lines, drop blank data lines, fix the amount fields."""
    stripped = text_lines.select("file_path", "line_no", ustrip("line").alias("line"))
    header = F.col("line_no") == 0
    return (stripped.where(header | (F.col("line") != ""))
            .select("file_path", "line_no",
                    F.when(header, F.col("line")).otherwise(normalize_amount_fields("line")).alias("line")))


def split_file_lines(files: DataFrame, name: str, content: str) -> DataFrame:
    """Lines of whole-file contents as ``(file_path, line_no, line)``, decoded
    as Latin-1 (byte for byte, so splitting on LF after decoding is exact).
    A final newline does not make an extra line."""
    text = latin1(content)
    body = F.when(text.endswith("\n"), F.expr(f"substring(decode({content}, 'ISO-8859-1'), 1, "
                                               f"length(decode({content}, 'ISO-8859-1')) - 1)")) \
        .otherwise(text)
    return files.select(F.col(name).alias("file_path"),
                        F.posexplode(F.split(body, "\n", -1)).alias("line_no", "line")) \
        .withColumn("line_no", F.col("line_no").cast("long"))


def join_quoted_lines(lines: DataFrame, chunk: int = 100_000) -> DataFrame:
    """CSV records of the physical lines ``(file_path, line_no, line)``.

    A line break inside double quotes belongs to the value, so the lines
    around it are one record. Gives ``file_path, record_no, line_no`` (of the
    record's first line), ``line`` and ``closed``. A file whose last quote
    stays open is given line by line, with ``closed`` false.

    A file is worked on in chunks of lines. Whether a chunk starts inside
    quotes follows from the number of quotes in those before it, one row each.
    """
    key = ["file_path", "_chunk"]
    within, earlier = Window.partitionBy(*key).orderBy("line_no"), Window.partitionBy("file_path").orderBy("_chunk")
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2
    # _open: whether the line's end is inside quotes if its chunk starts outside.
    rows = lines.select("file_path", "line_no", "line", F.expr(f"line_no div {chunk}").alias("_chunk"), odd.alias("_odd")) \
        .withColumn("_open", F.sum("_odd").over(within) % 2)
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(*key).agg(F.sum("_odd").alias("_quotes"), F.count_if(F.col("_open") == 0).alias("_n0"),
                                    F.count_if(F.col("_open") == 1).alias("_n1")) \
        .withColumns({"_start": F.coalesce(F.sum("_quotes").over(before), F.lit(0)) % 2,
                      "closed": F.sum("_quotes").over(Window.partitionBy("file_path")) % 2 == 0}) \
        .withColumn("_first", F.coalesce(F.sum(F.when(F.col("_start") == 0, F.col("_n0")).otherwise(F.col("_n1")))
                                         .over(before), F.lit(0)))
    ends = F.count_if(F.col("_open") == F.col("_start")).over(within.rowsBetween(Window.unboundedPreceding, -1))
    numbered = rows.join(chunks.select(*key, "_start", "_first", "closed"), key).withColumn(
        "record_no", F.when(F.col("closed"), F.col("_first") + F.coalesce(ends, F.lit(0))).otherwise(F.col("line_no")))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return numbered.groupBy("file_path", "record_no", "closed").agg(parts.alias("_lines")).select(
        "file_path", "record_no", F.get("_lines", F.lit(0))["line_no"].alias("line_no"),
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("line"), "closed")


def profile_files(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, UTF-8 validity, byte-order mark, CRLF
    line ends, stripped header and the greatest line number."""
    text = ustrip(latin1("raw"))
    first = F.col("line_no") == 0
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(text == "", 1).otherwise(0)).cast("long").alias("n_blank"),
        F.bool_and(F.expr("is_valid_utf8(raw)")).alias("utf8_valid"),
        F.coalesce(F.max(F.when(first, F.hex(F.substring("raw", 1, 3)) == "EFBBBF")),
                   F.lit(False)).alias("has_bom"),
        F.sum(F.when(F.hex(F.substring("raw", -1, 1)) == "0D", 1).otherwise(0)).cast("long").alias("n_crlf"),
        F.max(F.when(first, text)).alias("header"),
        F.max("line_no").alias("max_line_no"),
    )


# Dates are ISO unless other formats are named explicitly.
ISO_DATE = ("yyyy-MM-dd",)


def _date(v: Column, formats: tuple[str, ...] = ISO_DATE) -> Column:
    """The date of ``v`` in the first of ``formats`` it is written in exactly
    (formatting the date back must give ``v``, so ``2023-1-5`` is not ISO)."""
    out = None
    for fmt in formats:
        parsed = F.try_to_date(v, fmt)
        exact = F.when(F.date_format(parsed, fmt) == v, parsed)
        out = exact if out is None else F.coalesce(out, exact)
    return out


def _bigint(v: Column) -> Column:
    return F.when(v.rlike("^[0-9]+\\z"), v.try_cast("bigint"))


def _amount(v: Column) -> Column:
    return F.when(v.rlike("^-?[0-9]+(\\.[0-9]+)?\\z"), v.try_cast("decimal(18,2)"))


def _short(v: Column, limit: int | None) -> Column:
    return v if limit is None else F.when(F.length(v) <= limit, v)


def _validated(parsed: DataFrame, specs: list[tuple[str, Column]], width: int,
               keep: list[str]) -> DataFrame:
    """Apply typed conversions to ``fields`` and flag the line.

    ``specs`` is (name, typed expression over ``fields[i]``). A line is bad
    when its field count differs from ``width`` or any non-null field fails
    its conversion; bad lines get null typed columns and a reason.
    """
    f = F.col("fields")
    count_ok = F.size(f) == width
    typed = []
    reasons = []
    for i, (name, conv) in enumerate(specs):
        raw = F.get(f, i)
        value = conv(raw)
        typed.append((name, value))
        reasons.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"bad {name}")))
    error = F.when(~count_ok, F.concat(F.lit("field count "), F.size(f).cast("string"))) \
        .otherwise(F.coalesce(*reasons))
    staged = parsed.select(*keep, *[v.alias(n) for n, v in typed], error.alias("error"))
    ok = F.col("error").isNull()
    return staged.select(
        *keep, *[F.when(ok, F.col(n)).alias(n) for n, _ in typed],
        ok.alias("ok"), "error")


def parse_ledger_lines(clean: DataFrame, date_formats: tuple[str, ...] = ISO_DATE) -> DataFrame:
    """Typed ledger rows from cleaned data lines, rejects flagged with a reason."""
    data = clean.where(F.col("line_no") > 0).select(
        "file_path", "line_no", parse_csv_fields("line").alias("fields"))
    specs = [
        ("data_referencia", lambda v: _date(v, date_formats)),
        ("registro_ans", _bigint),
        ("cd_conta_contabil", lambda v: _short(v, 50)),
        ("descricao", lambda v: v),
        ("saldo_inicial", _amount),
        ("saldo_final", _amount),
    ]
    return _validated(data, specs, len(LEDGER_FIELDS), ["file_path", "line_no"])


def load_ledger_lines(lines: DataFrame, encoding: str = "ISO-8859-1",
                      date_formats: tuple[str, ...] = ISO_DATE) -> DataFrame:
    """Typed, validated load of every ledger file line (see :func:`parse_ledger_lines`)."""
    return parse_ledger_lines(clean_ledger_lines(lines, encoding), date_formats)


def parse_registry_lines(lines: DataFrame, encoding: str = "ISO-8859-1",
                         date_formats: tuple[str, ...] = ISO_DATE) -> DataFrame:
    """Typed registry rows from raw export lines: decoded (Latin-1 unless told
    otherwise), one trailing CR dropped, no other cleaning; over-long values
    and bad types flagged."""
    decoded = lines.where(is_registry_export()).select(
        "file_path", "line_no", transcode("raw", encoding).alias("line"))
    return parse_registry_text(decoded, date_formats)


def parse_registry_text(text_lines: DataFrame, date_formats: tuple[str, ...] = ISO_DATE) -> DataFrame:
    """Typed registry rows from decoded export lines ``(file_path, line_no,
    line)``: line 0 is the header; one trailing CR is dropped."""
    data = text_lines.where(F.col("line_no") > 0).select(
        "file_path", "line_no", parse_csv_fields(drop_one_cr(F.col("line"))).alias("fields"))
    specs = []
    for name, limit in REGISTRY_FIELDS:
        if name == "registro_ans":
            specs.append((name, _bigint))
        elif name == "data_registro_ans":
            specs.append((name, lambda v: _date(v, date_formats)))
        else:
            specs.append((name, lambda v, lim=limit: _short(v, lim)))
    return _validated(data, specs, len(REGISTRY_FIELDS), ["file_path", "line_no"])


def registry_key_violations(parsed: DataFrame) -> DataFrame:
    """Null or repeated registration numbers per export file, over valid lines."""
    ok = parsed.where(F.col("ok"))
    counts = ok.groupBy("file_path", "registro_ans").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.where(F.col("registro_ans").isNull() | (F.col("n_lines") > 1))


def load_csv(spark, path: str, glob: str = "[1-4][Tt]20*.csv") -> DataFrame:
    """Typed, validated ledger rows straight from quarterly CSV files
    (``glob`` picks the quarter files whatever the case of ``T``). A quoted
    value may hold line breaks; ``line_no`` is that of a record's first line."""
    from ledgerflow.sources.readers import read_lines

    lines = read_lines(spark, path, glob)
    decoded = lines.select("file_path", "line_no", latin1("raw").alias("line"))
    return parse_ledger_lines(sanitize_lines(join_quoted_lines(decoded)))


def rejects_by_reason(parsed: DataFrame) -> DataFrame:
    """Rejected lines of a typed load per file and reason, with the first
    and last line number, so a data team can find and fix the source rows."""
    bad = parsed.where(~F.col("ok"))
    return bad.groupBy("file_path", "error").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"))
