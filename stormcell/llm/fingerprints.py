"""Document fingerprints as invertible Bloom lookup tables (IBLTs) over paragraphs (Eppstein et al., 2011).

The digest of each distinct paragraph is inserted into three cells, each of which stores a count, the XOR of
its digests and the XOR of their checksums. Subtracting two tables cancels the paragraphs common to both texts.
The difference is decoded by peeling: a digest is recovered from a pure cell (one holding a single digest) and
removed from its other cells, exposing more pure cells until the table is empty. Two small fingerprints thus
identify exactly which paragraphs differ, regardless of text length. If too many differ to decode, both texts
are sketched again into a larger table.

Tables are stored as sorted arrays of non-empty cells, so building and subtracting them only sorts within a row.

Edge cases: a null text or fingerprint is treated as empty. Blank lines, paragraph order, duplicate paragraphs
and surrounding whitespace are ignored. Two texts without paragraphs have a similarity of 1. Rows are processed
independently, so ids have no effect. Other columns pass through unless an output column overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.functions.sql import let, with_columns
from stormcell.llm.columns import null_to_empty, packed, unpacked

N_HASHES = 3
CELLS_PER_HASH = 32
GROWTH = 8
# After this many retries, the cell count far exceeds the possible number of paragraph pairs in a text.
MAX_RETRIES = 16
# A table that is not decoded after this many peeling passes is nearly overloaded, so a larger one is tried.
MAX_PASSES = 16
EMPTY_DIGESTS = "CAST(array() AS array<bigint>)"


def compare_versions(
    rows: DataFrame,
    text_col: str,
    version_cols: dict[str, str],
    cells_per_hash: int = CELLS_PER_HASH,
) -> DataFrame:
    """Add the ``fingerprint`` of ``text_col`` to ``rows``, and a diff struct per ``name: column`` in ``version_cols``.

    A fingerprint is a string of bounded length. Each struct contains that version's ``fingerprint``; the sorted
    digests (``xxhash64``) of the paragraphs it ``removed`` and ``added``; ``likeness``, the Jaccard similarity of
    the two paragraph sets; and ``n_cells``, the size of the table that was successfully decoded.
    """
    subtable_size = f"{cells_per_hash}L"
    all_indices = range(len(version_cols) + 1)
    version_indices = range(1, len(version_cols) + 1)
    df = packed(
        rows,
        **{
            f"text{i}": null_to_empty(column)
            for i, column in enumerate((text_col, *version_cols.values()))
        },
    )
    df = with_columns(
        df, **{f"digests{i}": _paragraph_digests(f"text{i}") for i in all_indices}
    )
    df = with_columns(
        df,
        **{
            f"table{i}": _sum_entries(_table_entries(f"digests{i}", 1, subtable_size))
            for i in all_indices
        },
    )
    df = with_columns(
        df,
        **{
            f"difference{i}": _subtract_tables("table0", f"table{i}")
            for i in version_indices
        },
    )
    df = with_columns(
        df,
        **{
            f"first{i}": _peel_table(f"difference{i}", subtable_size)
            for i in version_indices
        },
    )
    df = with_columns(
        df,
        **{
            f"last{i}": _peel_with_retries(f"first{i}", "digests0", f"digests{i}")
            for i in version_indices
        },
    )

    def build_diff_struct(i: int) -> str:
        intersection_size = f"size(digests0) - size(last{i}.removed)"
        union_size = f"size(digests0) + size(last{i}.added)"
        return f"""struct({_serialize_table(f"table{i}")} AS fingerprint,
            sort_array(last{i}.removed) AS removed, sort_array(last{i}.added) AS added,
            coalesce(try_divide({intersection_size}, {union_size}), 1) AS likeness, {N_HASHES} * last{i}.size AS n_cells)"""

    diff_cols = {
        name: F.expr(build_diff_struct(i))
        for i, name in zip(version_indices, version_cols)
    }
    return unpacked(df, fingerprint=F.expr(_serialize_table("table0")), **diff_cols)


def compare_fingerprints(
    rows: DataFrame, old_col: str, new_col: str, cells_per_hash: int = CELLS_PER_HASH
) -> DataFrame:
    """Return ``rows`` with the digests ``removed`` and ``added`` between two columns of stored fingerprints.

    The original texts are not needed. Both outputs are null if too many paragraphs differ to decode at this table size.
    """
    df = with_columns(
        packed(rows, old=null_to_empty(old_col), new=null_to_empty(new_col)),
        old=_deserialize_table("old"),
        new=_deserialize_table("new"),
    )
    df = with_columns(df, difference=_subtract_tables("old", "new"))
    df = with_columns(df, peeled=_peel_table("difference", f"{cells_per_hash}L"))
    is_decoded = F.size("peeled.rest") == 0
    return unpacked(
        df,
        **{
            field: F.when(is_decoded, F.sort_array(f"peeled.{field}"))
            for field in ("removed", "added")
        },
    )


def _paragraph_digests(text: str) -> str:
    paragraphs = (
        rf"transform(split({text}, '\n'), line -> btrim(line, ' \t\u000B\u000C\r'))"
    )
    return f"array_distinct(transform(array_remove({paragraphs}, ''), paragraph -> xxhash64(paragraph)))"


def _cell_struct(
    cell_index: str, count: str, digest_xor: str, checksum_xor: str
) -> str:
    return f"named_struct('number', {cell_index}, 'count', {count}, 'digests', {digest_xor}, 'checks', {checksum_xor})"


def _table_entries(digests: str, sign: int, subtable_size: str) -> str:
    """Build SQL for the entries that insert (``sign`` 1) or delete (-1) each digest, one in each of three subtables."""
    cell_indices = (
        f"{subtable} * {subtable_size} + pmod(xxhash64(digest, {subtable}), {subtable_size})"
        for subtable in range(N_HASHES)
    )
    cells = ", ".join(
        _cell_struct(cell_index, str(sign), "digest", "xxhash64(digest)")
        for cell_index in cell_indices
    )
    return f"flatten(transform({digests}, digest -> array({cells})))"


def _sum_entries(entries: str) -> str:
    """Build SQL that sums ``entries`` by cell into a table, dropping cells whose entries cancel out."""
    group_starts = "filter(transform(ordered, (e, n) -> if(e.number = get(ordered, n - 1).number, -1, n)), n -> n >= 0)"
    group_tail = "slice(ordered, head + 2, coalesce(get(firsts, n + 1), size(ordered)) - head - 1)"
    merged_cell = _cell_struct(
        "a.number", "a.count + b.count", "a.digests ^ b.digests", "a.checks ^ b.checks"
    )
    totals = f"transform(firsts, (head, n) -> aggregate({group_tail}, ordered[head], (a, b) -> {merged_cell}))"
    cells = let(
        "ordered", f"sort_array({entries})", let("firsts", group_starts, totals)
    )
    return f"filter({cells}, cell -> cell.count != 0 OR cell.checks != 0L)"


def _subtract_tables(old_table: str, new_table: str) -> str:
    return _sum_entries(
        f"concat({old_table}, transform({new_table}, c -> {_cell_struct('c.number', '-c.count', 'c.digests', 'c.checks')}))"
    )


def _peel_table(table: str, subtable_size: str) -> str:
    """Build SQL that decodes a table difference into ``removed`` and ``added`` digests. ``rest`` is empty on success."""

    def build_state(
        remaining_cells: str, removed: str, added: str, is_stuck: str
    ) -> str:
        return f"struct({remaining_cells} AS rest, {removed} AS removed, {added} AS added, {is_stuck} AS is_stuck, {subtable_size} AS size)"

    def get_pure_digests(sign: int) -> str:
        return f"array_distinct(filter(s.rest, c -> c.count = {sign} AND xxhash64(c.digests) = c.checks).digests)"

    remaining_cells = _sum_entries(
        f"concat(s.rest, {_table_entries('gone', -1, subtable_size)}, {_table_entries('come', 1, subtable_size)})"
    )
    next_state = build_state(
        remaining_cells,
        "concat(s.removed, gone)",
        "concat(s.added, come)",
        "size(gone) + size(come) = 0",
    )
    peel_step = f"zip_with(array({get_pure_digests(1)}), array({get_pure_digests(-1)}), (gone, come) -> {next_state})[0]"
    initial_state = build_state("cells", EMPTY_DIGESTS, EMPTY_DIGESTS, "false")
    is_done = "s.is_stuck OR size(s.rest) = 0"
    final_state = f"aggregate(slice(cells, 1, {MAX_PASSES}), {initial_state}, (s, _) -> if({is_done}, s, {peel_step}))"
    return let("cells", table, final_state)


def _peel_with_retries(first_attempt: str, old_digests: str, new_digests: str) -> str:
    """Build SQL that returns ``first_attempt`` if it decoded fully, and otherwise retries with ever larger tables."""
    next_size = f"(tried.size * {GROWTH}L)"
    next_attempt = _peel_table(
        _sum_entries(
            f"concat({_table_entries(old_digests, 1, next_size)}, {_table_entries(new_digests, -1, next_size)})"
        ),
        next_size,
    )
    return f"aggregate(sequence(1, {MAX_RETRIES}), {first_attempt}, (tried, _) -> if(size(tried.rest) = 0, tried, {next_attempt}))"


def _serialize_table(table: str) -> str:
    cells = f"transform({table}, c -> array_join(array(c.number, c.count, c.digests, c.checks), ':'))"
    return f"concat('[', array_join({cells}, ' '), ']')"


def _deserialize_table(serialized: str) -> str:
    fields = f"transform(regexp_extract_all({serialized}, '[-0-9:]+', 0), cell -> split(cell, ':'))"
    return f"transform({fields}, f -> {_cell_struct('bigint(f[0])', 'int(f[1])', 'bigint(f[2])', 'bigint(f[3])')})"
