"""Hiremill: a job-posting warehouse and labour-market analytics on PySpark."""

__version__ = "0.1.0"
