"""Jobs that read and write the archive, the topic and the views."""
