"""Call anomaly detection and customer-note enrichment for telecom operators, built on PySpark."""

__version__ = "0.1.0"
