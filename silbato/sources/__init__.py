"""Sources and sinks: declared table schemas, readers, landing of fetched pages,
matchweek discovery from results pages, manifests and snapshot export."""
