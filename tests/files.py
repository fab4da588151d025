"""Helpers for writing input files and reading output files without Spark."""

import gzip
from pathlib import Path


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    """Write the files, compressing text if the name ends in .gz. Bytes are written unchanged."""
    for name, content in contents.items():
        if isinstance(content, str):
            content = (
                gzip.compress(content.encode())
                if name.endswith(".gz")
                else content.encode()
            )
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_files(folder: Path) -> dict[str, str]:
    """Return the text of every file under a folder, keyed and sorted by relative path."""
    files = sorted(path for path in folder.rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        ).decode()
        for path in files
    }


def modification_times(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def fastq_text(*sequences: str) -> str:
    return "".join(
        f"@r{i} x\n{seq}\n+\n{'I' * len(seq)}\n" for i, seq in enumerate(sequences)
    )
