"""Row-level expressions. Most take and return Spark SQL strings, which keeps wide plans fast to build."""
