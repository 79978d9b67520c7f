"""Helpers for writing synthetic files to drop folders."""

import json
import os
import uuid
from pathlib import Path


def drop(root: Path, relative_path: str, content: bytes, minute: int) -> None:
    path = root / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (1_700_000_000 + 60 * minute,) * 2)


def create_broken_symlink(root: Path, relative_path: str) -> Path:
    """Create a symlink that cannot be opened until the returned target path is written."""
    (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (root / relative_path).symlink_to(root / uuid.uuid4().hex)
    return (root / relative_path).readlink()


def write_arrival_notifications(root: Path, *keys: str) -> None:
    lines = "\n".join(json.dumps({"key": key}) for key in keys)
    drop(root, f"_arrivals/{uuid.uuid4().hex}.json", lines.encode(), minute=0)
