"""grantlake: a Spark-native lakehouse for research-funding data.

Landed CSV drops (Bronze) are cleaned into Silver Parquet tables, modelled as a
star schema (Gold), queried, published over JDBC and indexed for vector,
keyword and hybrid search.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
