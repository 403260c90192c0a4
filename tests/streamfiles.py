"""Cut a table into seq-ordered parquet files that a file stream reads in order."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_by_seq(table_path: str, out_dir: str, parts: int, start: int = 0,
                 stop: int | None = None) -> list[str]:
    """Write parts ``start..stop-1`` of ``parts`` seq ranges as files in out_dir.

    File modification times rise with the part number, so a file stream
    with one file per trigger reads them in seq order.
    """
    table = pq.read_table(table_path)
    seqs = table.column("seq")
    lo, hi = pc.min(seqs).as_py(), pc.max(seqs).as_py()
    width = (hi - lo) // parts + 1
    os.makedirs(out_dir, exist_ok=True)
    written = []
    for i in range(start, parts if stop is None else stop):
        mask = pc.and_(pc.greater_equal(seqs, lo + i * width), pc.less(seqs, lo + (i + 1) * width))
        path = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        written.append(path)
    return written
