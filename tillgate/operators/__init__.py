"""DataFrame-to-DataFrame operators: Silver build, profiles, monitors, gates,
defect injection, incremental merge, estimates and learned reports."""
