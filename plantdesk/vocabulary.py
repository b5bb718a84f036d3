"""Help desk constants: topic names, valid ticket field values and team routing."""

TICKET_TOPIC = "client_tickets"
SENSOR_TOPIC = "plant_sensors"

# The values a client can pick on the ticket form.
REQUEST_TYPES = ("billing", "technical", "account", "general")
PRIORITIES = ("low", "medium", "high", "critical")
URGENT_PRIORITIES = ("high", "critical")

# The team for each specialised request type. All other types are routed to the default team.
TEAM_BY_TYPE = {
    "billing": "Billing Team",
    "technical": "Technical Support",
    "account": "Account Management",
}
DEFAULT_TEAM = "General Support"
TEAMS = (*TEAM_BY_TYPE.values(), DEFAULT_TEAM)

# The documented formats and limits of the remaining ticket fields.
UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
CLIENT_ID_PATTERN = "CLIENT_[0-9]{4}"
MAX_REQUEST_LENGTH = 500
