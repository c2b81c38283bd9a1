"""Jobs that incrementally update stored tables from new files and changed rows, without a full reload."""
