"""Watermarks that record the last date in a gap-free table, from which its next update resumes."""

from datetime import date

from troygram.sources.store import Store, Table


def _watermark_key(table: Table) -> str:
    return f"{table.name}_through"


def get_watermark(store: Store, table: Table) -> date | None:
    """Return the date through which the table was last written, or None if none is recorded."""
    iso_date = store.notes.get(_watermark_key(table))
    return date.fromisoformat(iso_date) if iso_date else None


def set_watermark(store: Store, table: Table, as_of: date) -> None:
    """Set the watermark to ``as_of`` unconditionally, as needed for a full rewrite."""
    store.notes[_watermark_key(table)] = as_of.isoformat()


def clear_watermark(store: Store, table: Table) -> None:
    """Remove the watermark for a write that incremental updates cannot resume from."""
    store.notes.pop(_watermark_key(table), None)


def advance_watermark(store: Store, table: Table, as_of: date) -> date | None:
    """Advance the watermark to ``as_of`` and return its previous value.

    The watermark cannot move backward, as that would leave stale rows after the updated dates.
    """
    prev_watermark = get_watermark(store, table)
    if prev_watermark and as_of < prev_watermark:
        raise ValueError(f"the rows of {table.name} already reach {prev_watermark}")
    set_watermark(store, table, as_of)
    return prev_watermark
