"""Compaction that bounds a table's folder count under frequent small appends."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from starkiln.sources.files import Location
from starkiln.sources.warehouse import Table

MAX_FOLDERS = 12


def compact(table: Table, max_folders: int = MAX_FOLDERS) -> None:
    """Merge the newest folders of each partition that exceeds ``max_folders``, preserving rows and version notes.

    An older folder is included only once the newer ones together reach its size, so large folders are rarely rewritten.
    """
    version = table.version()
    by_partition = defaultdict(list)
    for folder in version.folders:
        by_partition[table.partition_of(folder)].append(folder)
    fragmented_partitions = (
        folders for folders in by_partition.values() if len(folders) > max_folders
    )
    if to_compact := [
        folder
        for folders in fragmented_partitions
        for folder in _newest(table, folders, max_folders)
    ]:
        unchanged = [folder for folder in version.folders if folder not in to_compact]
        folders = [*unchanged, *table.gather(to_compact, version).folders]
        table.ledger.append(
            {table.name: replace(version, number=version.number + 1, folders=folders)}
        )
        table.publish()


def _newest(table: Table, folders: Sequence[str], max_folders: int) -> Sequence[str]:
    sizes = [
        Location(table.spark, f"{table.path}/{folder}").size() for folder in folders
    ]
    start = max_folders - 1
    while start and sizes[start - 1] <= sum(sizes[start:]):
        start -= 1
    return folders[start:]
