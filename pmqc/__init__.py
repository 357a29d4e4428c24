"""pmqc: Spark jobs that extract, profile and quality-control hourly
particulate-matter composition (PM, water-soluble ions, organic/elemental
carbon and trace elements) for a whole monitoring network at once."""

__all__ = ["catalog"]
