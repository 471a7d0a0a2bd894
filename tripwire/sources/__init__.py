"""Sources and sinks: Kafka-layout records, text lines, sockets and JDBC."""
