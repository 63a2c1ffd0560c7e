"""Data loading and export: resets, appends, validated loads and text dumps."""
