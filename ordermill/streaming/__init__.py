"""Structured Streaming jobs.

Each job streams the change feed until it has caught up, then returns its result table.
When rerun with the same ``out_dir``, it resumes from its checkpoint. Settings come from
``replay.toml`` unless ``settings_file`` points to another file, which may configure a Kafka source.
"""
