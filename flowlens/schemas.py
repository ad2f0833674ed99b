"""Field names and layouts shared by the flow tables, the topic and the store."""

from __future__ import annotations

# The 39 numeric fields of one stream flow record, by their wire names, in wire order.
STREAM_NUMERIC_FIELDS = [
    "Header_Length", "Protocol Type", "Time_To_Live", "Rate",
    "fin_flag_number", "syn_flag_number", "rst_flag_number", "psh_flag_number",
    "ack_flag_number", "ece_flag_number", "cwr_flag_number",
    "ack_count", "syn_count", "fin_count", "rst_count",
    "HTTP", "HTTPS", "DNS", "Telnet", "SMTP", "SSH", "IRC", "TCP", "UDP",
    "DHCP", "ARP", "ICMP", "IGMP", "IPv", "LLC",
    "Tot sum", "Min", "Max", "AVG", "Std", "Tot size", "IAT", "Number", "Variance",
]

# Wire keys the research data carries beyond the stream's 39 (48 feature names in all).
EXTRA_WIRE_FEATURES = [
    "flow_duration", "Duration", "Srate", "Drate", "urg_count",
    "Magnitue", "Radius", "Covariance", "Weight",
]
WIRE_FEATURES = STREAM_NUMERIC_FIELDS + EXTRA_WIRE_FEATURES

LABEL_KEY = "Label"

# The 31 model inputs shared by the two deployed autoencoders, in model order.
MODEL_INPUTS = [
    "Header_Length", "Protocol Type", "Time_To_Live", "Rate",
    "fin_flag_number", "syn_flag_number", "psh_flag_number", "ack_flag_number",
    "ece_flag_number", "cwr_flag_number",
    "HTTP", "HTTPS", "DNS", "Telnet", "SMTP", "SSH", "IRC", "TCP", "UDP",
    "DHCP", "ARP", "ICMP", "IGMP",
    "Tot sum", "Min", "Max", "AVG", "Std", "IAT", "Number", "Variance",
]

# A second selected list of 31; four of its names are not carried by the stream.
SELECTED_FEATURES = [
    "flow_duration", "Header_Length", "Protocol Type", "Duration", "Rate",
    "fin_flag_number", "syn_flag_number", "rst_flag_number", "psh_flag_number",
    "ack_flag_number", "ack_count", "syn_count", "fin_count", "urg_count",
    "HTTP", "HTTPS", "DNS", "TCP", "UDP", "ARP", "ICMP", "IPv",
    "Tot sum", "Min", "Max", "AVG", "Std", "Tot size", "IAT", "Covariance", "Variance",
]
SELECTED_ALIASES = {"flow_duration": "Duration"}

# The 22 isolation-forest inputs, as research column names, in model order
# (duration stands for the time to live in the research table).
FOREST_FEATURES = [
    "header_length", "protocol_type", "duration", "rate",
    "fin_flag_number", "syn_flag_number", "psh_flag_number", "ack_flag_number",
    "syn_count", "fin_count", "ack_count", "rst_count",
    "http", "https", "tcp", "udp", "icmp",
    "tot_sum", "min", "max", "iat", "variance",
]

# Benign label in each convention.
RESEARCH_BENIGN = "BenignTraffic"
STREAM_BENIGN = "BENIGN"

# Stored point layouts.
TRAFFIC_MEASUREMENT = "flow_traffic"
SCORE_MEASUREMENT = "flow_scores"
TRAFFIC_FIELDS = [
    "header_length", "time_to_live", "rate", "tot_sum", "avg", "std",
    "variance", "iat", "reconstruction_error",
]
TRAFFIC_TAGS = ["label", "protocol", "predicted_anomaly"]
FORENSIC_TAGS = ["device_ip", "device_type", "protocol", "attack_label"]
ALL_TAGS = ["label", "protocol", "predicted_anomaly", "device_ip", "device_type", "attack_label"]
FORENSIC_FIELDS = [
    "reconstruction_error", "is_anomaly", "flow_duration", "rate", "srate",
    "drate", "magnitude", "radius", "weight",
]


def snake(name: str) -> str:
    """Wire name to column name: lower case, spaces as underscores (``Tot sum`` -> ``tot_sum``)."""
    return name.lower().replace(" ", "_")


def score_field(name: str) -> str:
    """Wire name to score-point field name: spaces as underscores, case kept."""
    return name.replace(" ", "_")
