"""Jobs that read inputs, maintain state and publish outputs."""
