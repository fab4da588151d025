"""Constants and defaults for the file formats shared with other metagenomics tools."""

# One-letter codes of the ranks at which abundance can be estimated.
RANK_CODES = {
    "phylum": "P",
    "class": "C",
    "order": "O",
    "family": "F",
    "genus": "G",
    "species": "S",
}
# Clade reports also use codes for the higher ranks, the root and unclassified reads.
REPORT_RANK_CODES = {"domain": "D", "superkingdom": "D", "kingdom": "K", **RANK_CODES}
ROOT_CODE = "R"
UNCLASSIFIED_CODE = "U"
CLASSIFIED_CODE = "C"
ROOT_TAXID = 1
UNCLASSIFIED_TAXID = 0

# The label of k-mers with an ambiguous base in a hit list.
AMBIGUOUS_LABEL = "A"
# The marker that precedes a taxid in a FASTA header.
TAXID_TAG = "|kraken:taxid|"
# The value of the classifier column in standardized abundance tables.
CLASSIFIER_LABEL = "kraken_bracken"

# Stage names in the status log, and the placeholder rank for sample-level entries.
CLASSIFY_STAGE = "kraken2"
ESTIMATE_STAGE = "bracken"
NO_RANK = "-"

# Suffixes of accepted input files.
FASTQ_SUFFIX = ".fq.gz"
FASTA_SUFFIXES = (".fna", ".fasta")

# Workflow defaults.
WORKFLOW_RANKS = ("phylum", "family", "genus", "species")
WORKFLOW_READ_LEN = 50
WORKFLOW_MIN_READS = 10
MIN_ABUNDANCE = 0.001

# Batch job defaults.
BATCH_RANKS = ("phylum", "species")
BATCH_READ_LEN = 75
BATCH_MIN_READS = 0
