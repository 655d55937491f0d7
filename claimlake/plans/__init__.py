"""Plans that tie layers together: derived layers, refreshes and report entry points."""
