"""Data readers and writers. Every path is a Hadoop URI, so local directories, HDFS and object stores all work."""
