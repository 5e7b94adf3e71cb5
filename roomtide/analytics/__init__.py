"""DataFrame transformations for chat, gift, viewer, vehicle and message log analytics."""
