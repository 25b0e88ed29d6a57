"""Spark jobs for exporting tables to files with exact names and transferring files in bulk."""

from filedrop.operators.contents import with_checksum
from filedrop.operators.copying import RunPaused
from filedrop.operators.export import export
from filedrop.operators.export_many import export_files
from filedrop.operators.listing import list_folders, walk, with_exists
from filedrop.operators.removal import delete_files, delete_paths
from filedrop.operators.rotation import rotate_files
from filedrop.operators.transfers import copy_files, deliver_files, move_files
from filedrop.sources.exported import read_export, read_exports
from filedrop.sources.remote_files import register_remote_files
from filedrop.state import Journal, VersionedTable
from filedrop.storage import Tree
from filedrop.storage.hadoop import authorise_bucket
from filedrop.trees import STORE, Trees

__all__ = [
    "STORE",
    "Journal",
    "RunPaused",
    "Tree",
    "Trees",
    "VersionedTable",
    "authorise_bucket",
    "copy_files",
    "delete_files",
    "delete_paths",
    "deliver_files",
    "export",
    "export_files",
    "list_folders",
    "move_files",
    "read_export",
    "read_exports",
    "register_remote_files",
    "rotate_files",
    "walk",
    "with_checksum",
    "with_exists",
]
