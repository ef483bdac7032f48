"""Tables stored as plain folders of files on any file system that Spark can write to."""
