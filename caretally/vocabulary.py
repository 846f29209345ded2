"""String constants for source system values and report labels. All are compared by exact match."""

# Booking statuses. Future slots also appear as no-shows.
ATTENDED = "Прием состоялся"
NO_SHOW = "Неявка"
CANCELLED = "Запись отменена"
RESCHEDULED = "Запись перенесена"
PLANNED = "Запланирован"

# Labels in the unit column that identify subtotal rows in the booking log.
SUBTOTAL_LABELS = ("Максимум", "Итог", "Среднее", "Количество")

# Placeholder name key used to book and serve patients without a card.
WALK_IN = "ПАЦИЕНТ БЕЗ КАРТЫ"

# Check-up cards: the qualifying closing reason and exam types, and the status of an annulled card.
EXAM_PASSED = "Обследование пройдено"
COUNTED_EXAM_TYPES = (
    "404н Диспансеризация",
    "404н Профилактические медицинские осмотры",
)
ANNULLED = "Аннулирована"

# Ambulance calls: sex values, the flag for a call about the chronic diagnosis, and the admission outcome.
FEMALE = "Женский"
MALE = "Мужской"
YES = "Да"
ADMITTED = "Госпитализирован"

# Report labels.
MAIN_SITE = "Ленинградская 9"
NOT_STATED = "Не указано"
TOTAL = "Итого"
NO_DATA = "нет данных"
UNSCHEDULED = "вне расписания"
WEEKDAYS = (
    "Понедельник",
    "Вторник",
    "Среда",
    "Четверг",
    "Пятница",
    "Суббота",
    "Воскресенье",
)
