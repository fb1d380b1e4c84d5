"""End-to-end jobs: catalog conform and loads, the user dimension, reports and audits."""
