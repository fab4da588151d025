"""End-to-end jobs: each reads its inputs, chains operators and publishes its output folder."""
