"""Reader for the library build configuration: genome catalogue, builds and index parameters.

::

    kmer_len: 30
    minimizer_len: 21
    minimizer_spaces: 5
    read_length: 50
    genomes:
      fowl: {accession: ASM_1.2, label: Fowl, taxid: 1234, method: manual}
    db_builds:
      standard: {includes: [fowl]}
"""

import json
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cladewise.errors import require
from cladewise.functions.sequences import MinimizerScheme
from cladewise.sources.tables import SCHEMAS
from cladewise.vocabulary import WORKFLOW_READ_LEN

try:
    import yaml
except ImportError:
    yaml = None

# Maps config keys to MinimizerScheme parameter names.
SCHEME_KEYS = {"kmer_len": "k", "minimizer_len": "length", "minimizer_spaces": "spaces"}


@dataclass(frozen=True)
class BuildConfig:
    genomes: DataFrame
    builds: DataFrame
    scheme: MinimizerScheme
    read_len: int


def read_build_config(spark: SparkSession, path: str) -> BuildConfig:
    """Read a local JSON file, or a YAML file if PyYAML is installed. Unknown keys are ignored."""
    config_file = Path(path)
    require(config_file.is_file(), f"configuration not found: {path}")
    require(
        config_file.suffix == ".json" or yaml is not None,
        "reading YAML needs PyYAML; or use JSON",
    )
    parse = json.loads if config_file.suffix == ".json" else yaml.safe_load
    config = parse(config_file.read_text(encoding="utf-8"))
    genome_rows = [
        (name, *map(entry.get, ("accession", "label", "taxid", "method")))
        for name, entry in (config.get("genomes") or {}).items()
    ]
    build_rows = [
        (name, (entry or {}).get("includes"))
        for name, entry in (config.get("db_builds") or {}).items()
    ]
    scheme_kwargs = {
        name: config[key] for key, name in SCHEME_KEYS.items() if key in config
    }
    return BuildConfig(
        genomes=spark.createDataFrame(genome_rows, SCHEMAS["genomes"]),
        builds=spark.createDataFrame(build_rows, SCHEMAS["library_builds"]),
        scheme=MinimizerScheme(**scheme_kwargs),
        read_len=config.get("read_length", WORKFLOW_READ_LEN),
    )
