"""Channel, chat and platform-wide metrics beyond the standard reports."""
