"""Bills of materials from stored detections and OCR reads.

The build, per page:

1. Tables are the valid detections of the read classes; per page and class
   only the one with the lowest ``det_idx`` is used.
2. Each cell's current read gives its text; per-table facts (size, failed
   reads, Type 2 start, Type 1 width risk) come from one aggregation.
3. The page outcome depends only on those facts and the title cells, so it is
   decided before any row is assembled. Rows are then assembled only for the
   tables that give lines, and each row carries its page's outcome and title
   fields from the row skeleton.
4. Type 1 rows are filtered and mapped; Type 2 rows are renumbered by a
   chunked running maximum and gaps are filled; both are translated and
   classified, stamped, and numbered per page.

Pages are independent and keyed by ``page_id`` throughout; a very large
table is split into row chunks wherever rows are ordered or generated.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomforge import config
from bomforge.operators import chunks as ch
from bomforge.operators import tables as tb
from bomforge.operators import type1, type2
from bomforge.operators.glossary import bounded_broadcast, glossary_table
from bomforge.operators.grid import assemble_cell_text, grid_rows
from bomforge.operators.title import title_fields
from bomforge.functions.text import null_token_cells
from bomforge.sources.detections import filter_required_regions

TK = ["page_id", "det_idx"]
MERGED_STATUSES = (config.OK, config.TITLE_UNREADABLE, config.STAMP_FAILED)

BOM_COLUMNS = (
    "page_id", "line_no", "layout", "src_row", "is_filled", "support_code", "title_ref",
    "reserved", "item_no", "name", "name_zh", "spec", "dim3", "quantity", "material",
    "material_class", "unit_weight", "total_weight",
)
LINE_COLUMNS = (
    "item_no", "name", "name_zh", "spec", "dim3", "quantity", "material", "material_class",
    "unit_weight", "total_weight",
)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and cut its lineage.

    A reliable checkpoint: a lost executor never recomputes the stages before
    it, and every later use reads the stored rows. The folder is the cluster's
    ``spark.checkpoint.dir``.
    """
    from bomforge.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class BomBuild:
    """All stages of the build over one archive, as lazily built DataFrames."""

    def __init__(self, page_dirs: DataFrame, detect_files: DataFrame, ocr_reads: DataFrame | None,
                 term_map: DataFrame, max_gap: int = config.MAX_GAP,
                 tokens=config.MISSING_TOKENS, materialize_cells: bool = True,
                 cells: DataFrame | None = None):
        """``cells``, as ``assemble_cell_text`` gives them, take the place of ``ocr_reads``."""
        self.page_dirs = page_dirs
        self.detect_files = detect_files
        self.ocr_reads = ocr_reads
        self.term_map = term_map
        self.max_gap = max_gap
        self.tokens = tokens
        self.materialize_cells = materialize_cells
        self.given_cells = cells

    # -- inputs -------------------------------------------------------------
    @cached_property
    def glossary(self) -> DataFrame:
        return bounded_broadcast(glossary_table(self.term_map))

    @cached_property
    def cells(self) -> DataFrame:
        cells = assemble_cell_text(self.ocr_reads) if self.given_cells is None else self.given_cells
        return materialize(cells) if self.materialize_cells else cells

    @cached_property
    def facts(self) -> DataFrame:
        return tb.table_facts(self.cells, self.tokens)

    @cached_property
    def detections(self) -> DataFrame:
        return filter_required_regions(self.detect_files)

    @cached_property
    def tables(self) -> DataFrame:
        """Detected Type 1, Type 2 and title tables with facts, fact-level status and first flag."""
        dets = self.detections.where(
            F.col("label_id").isin(config.TYPE1_CLASS, config.TYPE2_CLASS, config.TITLE_CLASS))
        t = tb.detected_tables(dets, self.facts)
        label = F.col("label_id")
        status = (F.when(label == config.TYPE1_CLASS, tb.type1_status(t))
                  .when(label == config.TYPE2_CLASS, tb.type2_precheck(t))
                  .otherwise(tb.title_status(t)))
        # Detections per page are few (bounded by the detector's output).
        first = Window.partitionBy("page_id", "label_id").orderBy("det_idx")
        out = t.select("*", status.alias("fact_status"),
                       (F.row_number().over(first) == 1).alias("is_first"))
        # One row per table, used by every later stage: stored once.
        return materialize(out) if self.materialize_cells else out

    # -- title and page outcome ---------------------------------------------
    @cached_property
    def titles(self) -> DataFrame:
        """Title fields of every page's first title table."""
        first_titles = self.tables.where((F.col("label_id") == config.TITLE_CLASS) & F.col("is_first"))
        return title_fields(first_titles, self.cells).select(
            "page_id", "det_idx", "support_code", "title_ref", "too_small",
            F.col("fact_status").alias("title_status"))

    @cached_property
    def page_facts(self) -> DataFrame:
        """Per page with detections: which tables it has and their first tables' facts."""
        t = self.tables
        label, first = F.col("label_id"), F.col("is_first")
        agg = t.groupBy("page_id").agg(
            F.bool_or(label == config.TYPE1_CLASS).alias("has_type1"),
            F.bool_or(label == config.TITLE_CLASS).alias("has_title"),
            F.min(F.when(label == config.TYPE1_CLASS, F.col("det_idx"))).alias("type1_det"),
            F.min(F.when(label == config.TYPE2_CLASS, F.col("det_idx"))).alias("type2_det"),
            F.max(F.when(first & (label == config.TYPE1_CLASS), F.col("fact_status"))).alias(
                "type1_status"))
        titles = self.titles.select("page_id", F.col("det_idx").alias("title_det"),
                                    "support_code", "title_ref", "title_status")
        return agg.join(titles, "page_id", "left")

    @cached_property
    def page_outcomes(self) -> DataFrame:
        """Outcome of every listed page, before lines are counted."""
        if self.page_dirs is None:
            pages = self.detections.select("page_id", "batch").distinct().withColumn(
                "ocr_done", F.lit(True))
        else:
            pages = self.page_dirs.select("page_id", "batch", "ocr_done")
        p = pages.join(self.page_facts, "page_id", "left")
        status = (F.when(~F.col("ocr_done"), F.lit(config.OCR_MISSING))
                  .when(~(F.coalesce("has_type1", F.lit(False)) & F.coalesce("has_title", F.lit(False))),
                        F.lit(config.MISSING_TABLE))
                  .when(F.col("type1_status") != config.OK, F.lit(config.TYPE1_FAILED))
                  .when(F.col("title_status") == config.UNREADABLE, F.lit(config.TITLE_UNREADABLE))
                  .when(F.col("title_status") == config.TOO_SMALL, F.lit(config.STAMP_FAILED))
                  .otherwise(F.lit(config.OK)))
        out = p.select("*", status.alias("status"))
        return materialize(out) if self.materialize_cells else out

    # -- rows of every parts list -------------------------------------------
    @cached_property
    def _page_carry(self) -> DataFrame:
        """Per page: outcome and title fields, carried onto the rows of its tables."""
        return self.page_outcomes.select(
            "page_id", F.col("status").alias("page_status"), "support_code", "title_ref")

    @cached_property
    def part_tables(self) -> DataFrame:
        """Parts lists whose rows are needed: Type 1 lists accepted by their facts and
        Type 2 lists that need a row scan, each with its page's outcome."""
        label, status = F.col("label_id"), F.col("fact_status")
        todo = self.tables.where(((label == config.TYPE1_CLASS) & (status == config.OK))
                                 | ((label == config.TYPE2_CLASS) & status.isNull()))
        return todo.join(self._page_carry, "page_id", "left")

    @cached_property
    def part_rows(self) -> DataFrame:
        """Loaded rows of every table in ``part_tables``, assembled once and stored."""
        carry = ("label_id", "is_first", "type2_start", "page_status", "support_code", "title_ref")
        rows = grid_rows(self.cells, self.part_tables, "n_loaded_rows", carry)
        rows = rows.withColumn("cells", null_token_cells("cells", self.tokens))
        return materialize(rows) if self.materialize_cells else rows

    @cached_property
    def all_type1_rows(self) -> DataFrame:
        """Loaded rows of every accepted Type 1 table, with the row rules."""
        return type1.with_row_rules(self.part_rows.where(F.col("label_id") == config.TYPE1_CLASS))

    @cached_property
    def all_type1_lines(self) -> DataFrame:
        return type1.lines_from_rows(self.all_type1_rows.where("kept"), self.glossary, self.tokens)

    @cached_property
    def all_type2_body(self) -> DataFrame:
        rows = self.part_rows.where(F.col("label_id") == config.TYPE2_CLASS)
        body = type2.scan_body(rows, self.max_gap)
        return materialize(body) if self.materialize_cells else body

    @cached_property
    def all_type2_status(self) -> DataFrame:
        t2 = self.tables.where(F.col("label_id") == config.TYPE2_CLASS)
        flags = type2.body_flags(self.all_type2_body, self.max_gap)
        t = t2.join(flags, TK, "left")
        status = type2.status_from_flags(F.col("fact_status"))
        return t.select("page_id", "det_idx", "label_name", "n_loaded_rows", "is_first",
                        status.alias("status"),
                        F.when(status == config.OK, F.col("n_items")).alias("n_items"))

    def _type2_lines(self, body: DataFrame, facts: DataFrame) -> DataFrame:
        """Lines of the body rows of tables in ``facts`` (one row per accepted table)."""
        by_chunk = facts.withColumn("_chunk", F.explode(F.sequence(
            F.lit(0), ch.chunk_of(F.greatest(F.col("n_loaded_rows") - 1, F.lit(0)))))).drop(
            "n_loaded_rows")
        body = body.join(by_chunk, [*TK, "_chunk"], "inner")
        return type2.lines_from_items(type2.numbered_items(body), self.glossary)

    @cached_property
    def all_type2_lines(self) -> DataFrame:
        ok = (self.all_type2_status.where(F.col("status") == config.OK)
              .select(*TK, "n_loaded_rows"))
        return self._type2_lines(self.all_type2_body, ok)

    # -- the first table per page and class -----------------------------------
    @cached_property
    def type1_lines(self) -> DataFrame:
        """Lines of each merged page's first Type 1 table."""
        lines = self.all_type1_lines.where(
            F.col("is_first") & F.col("page_status").isin(*MERGED_STATUSES))
        return lines.withColumn("layout", F.lit(1)).withColumn("is_filled", F.lit(False))

    @cached_property
    def type1_counts(self) -> DataFrame:
        return self.type1_lines.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_type1"))

    @cached_property
    def type2_status(self) -> DataFrame:
        """Status and item count of every page's first Type 2 table."""
        return self.all_type2_status.where("is_first").select(
            "page_id", "det_idx", "n_loaded_rows", F.col("status").alias("type2_status"), "n_items")

    @cached_property
    def type2_lines(self) -> DataFrame:
        """Lines of accepted first Type 2 tables of merged pages, with their page line numbers."""
        facts = (self.type2_status.where(F.col("type2_status") == config.OK)
                 .join(self.type1_counts, "page_id", "left")
                 .select(*TK, "n_loaded_rows", F.coalesce("n_type1", F.lit(0)).alias("_n1")))
        body = self.all_type2_body.where(
            F.col("is_first") & F.col("page_status").isin(*MERGED_STATUSES))
        lines = self._type2_lines(body, facts)
        return lines.select(
            "*", F.lit(2).alias("layout"),
            (F.col("_n1") + F.col("item_no") - 1).cast("int").alias("line_no"))

    # -- merged, stamped and ordered lines -----------------------------------
    @cached_property
    def type1_numbered(self) -> DataFrame:
        lines = ch.ranked_within(self.type1_lines, TK, "src_row", "line_no")
        return lines

    @cached_property
    def merged(self) -> DataFrame:
        """Lines of pages whose first Type 1 table is accepted: Type 1, then Type 2."""
        cols = ["batch", "page_id", "det_idx", "layout", "line_no", "src_row", "is_filled", "page_status",
                "support_code", "title_ref", *LINE_COLUMNS]
        one = self.type1_numbered.select(*cols)
        two = self.type2_lines.select(*cols)
        return one.unionByName(two)

    @cached_property
    def stamped(self) -> DataFrame:
        """Merged lines of pages whose title block is readable and large enough."""
        return self.merged.where(F.col("page_status") == config.OK)

    @cached_property
    def bom_lines(self) -> DataFrame:
        return self.lines_by_batch.drop("batch")

    @cached_property
    def lines_by_batch(self) -> DataFrame:
        """The finished lines with their page's batch, which they carry all the way from its tables."""
        s = self.stamped
        return s.select(
            "batch", "page_id", F.col("line_no").cast("int").alias("line_no"),
            F.col("layout").cast("int").alias("layout"),
            F.col("src_row").cast("int").alias("src_row"), "is_filled", "support_code",
            "title_ref", F.lit(None).cast("string").alias("reserved"), *LINE_COLUMNS)

    @cached_property
    def page_status(self) -> DataFrame:
        return self.page_status_by_batch.drop("batch")

    @cached_property
    def page_status_by_batch(self) -> DataFrame:
        """One outcome per listed page with the Type 2 status and the stamped line count."""
        t2 = self.type2_status.select("page_id", "type2_status", "n_items")
        p = (self.page_outcomes.join(t2, "page_id", "left")
             .join(self.type1_counts, "page_id", "left"))
        n = F.coalesce("n_type1", F.lit(0)) + F.coalesce(F.col("n_items").cast("long"), F.lit(0))
        return p.select(
            "batch", "page_id", "status",
            F.coalesce("type2_status", F.lit(config.ABSENT)).alias("type2_status"),
            F.when(F.col("status") == config.OK, n).otherwise(F.lit(0)).cast("long").alias("n_lines"))

    @cached_property
    def table_status(self) -> DataFrame:
        return self.table_status_by_batch.drop("batch")

    @cached_property
    def table_status_by_batch(self) -> DataFrame:
        """Outcome and line count of every Type 1, Type 2 and title table."""
        t = self.tables
        n1 = self.all_type1_lines.groupBy(*TK).agg(F.count(F.lit(1)).alias("_n1"))
        t2 = self.all_type2_status.select(*TK, F.col("status").alias("_s2"), "n_items")
        j = t.join(n1, TK, "left").join(t2, TK, "left")
        label = F.col("label_id")
        status = F.when(label == config.TYPE2_CLASS, F.col("_s2")).otherwise(F.col("fact_status"))
        lines = (F.when(label == config.TYPE1_CLASS, F.coalesce("_n1", F.lit(0)))
                 .when(label == config.TYPE2_CLASS, F.coalesce(F.col("n_items").cast("long"), F.lit(0)))
                 .otherwise(F.lit(0)))
        return j.select("batch", "page_id", "det_idx", "label_name", status.alias("status"),
                        F.when(status == config.OK, lines).otherwise(F.lit(0)).cast("long")
                        .alias("n_lines"))


class GridBuild(BomBuild):
    """Lines of all stored parts lists, whether or not a detection names them.

    Tables come from the cells themselves. A failed read rules out a Type 2 list,
    whose numbering needs every row, but not the other rows of a Type 1 list.
    """

    @cached_property
    def facts(self) -> DataFrame:
        type1_list = F.col("table_name").startswith(config.TABLE_CLASSES[config.TYPE1_CLASS] + "-")
        return super().facts.withColumn("any_failed", F.col("any_failed") & ~type1_list)

    @cached_property
    def detections(self) -> DataFrame:
        name = F.regexp_extract("table_name", "^(.*)-[0-9]+$", 1)
        label = F.lit(None).cast("int")
        for class_id in (config.TYPE1_CLASS, config.TYPE2_CLASS):
            label = F.when(name == config.TABLE_CLASSES[class_id], class_id).otherwise(label)
        return self.facts.select("batch", "page_id", "det_idx", label.alias("label_id"),
                                 name.alias("label_name"), "table_name")

    @cached_property
    def _page_carry(self) -> DataFrame:
        """Nothing is known of the pages."""
        nothing = [F.lit(None).cast("string").alias(c)
                   for c in ("page_status", "support_code", "title_ref")]
        return self.facts.select("page_id", *nothing).distinct()
