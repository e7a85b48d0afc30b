"""Sources and sinks: input tables, the landed CSV feed, stored table versions and the workspace."""
