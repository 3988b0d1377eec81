"""Security, compliance and backup checks for a web-hosting fleet, as Spark jobs."""

__version__ = "0.1.0"
