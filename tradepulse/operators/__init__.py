"""Reports over web events, lines, messages and snapshots, as DataFrame functions."""
